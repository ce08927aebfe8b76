"""Token id serialization, and a cache that lets a task tokenize each distinct word once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from struct import pack
from typing import AnyStr

ID_BYTES = 4

_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 32


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(data, "<u4")``."""
    return pack(f"<{len(ids)}I", *ids)


class TokenCache(dict[AnyStr, bytes]):
    """A bounded cache of packed token ids for short words, about 160 MB for typical text.

    When full, it evicts the most recently added entries. Frequent words appear early, so they stay cached.
    """

    def encode_word(self, word: AnyStr) -> bytes:
        """Return a word's packed token ids on a cache miss. Subclasses must implement this."""
        raise NotImplementedError

    def __missing__(self, word: AnyStr) -> bytes:
        packed = self.encode_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _CACHED_WORDS:
                for _ in range(1 + _CACHED_WORDS // 4):
                    self.popitem()
            self[word] = packed
        return packed

    def encode_words(self, words: Iterable[AnyStr]) -> bytes:
        """Return the concatenated packed token ids of ``words``."""
        return b"".join(map(self.__getitem__, words))
