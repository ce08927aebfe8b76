"""Byte-level BPE encoding and decoding as Spark column expressions, using a token-to-rank vocabulary."""

from __future__ import annotations

import sys
from base64 import b64decode
from collections.abc import Mapping
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from farehouse.llm.batches import apply_text_udf
from farehouse.llm.frames import encode_utf8
from farehouse.llm.token_cache import ID_BYTES, TokenCache, pack_ids
from farehouse.llm.words import lengths_to_offsets

# GPT-2 style pre-tokenization pattern. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = 1 << 62
_UNASSIGNED_CHARACTER = "\uffff"


class ByteBpe:
    """A BPE tokenizer whose vocabulary is broadcast to the executors. A token's id is its rank.

    Encoding and decoding are plain column expressions, so they work on any DataFrame, need no shuffle,
    and process each row independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("The vocabulary must hold every single byte.")
        by_rank = {rank: token for token, rank in ranks.items()}
        self._encoder = spark.sparkContext.broadcast(_Encoder(dict(ranks), pattern))
        self._tokens = spark.sparkContext.broadcast(
            pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed little-endian uint32 token ids. Null or empty text produces no ids.

        There are no special tokens. Among pairs of equal rank, the leftmost is merged first. Encoding an
        n-byte word takes O(n log n) time, so even text without whitespace is handled efficiently.
        """
        encoder = self._encoder
        return apply_text_udf(
            lambda texts: encoder.value.encode(texts), "binary", encode_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids from ``encode`` to bytes. Null input gives empty bytes; an unknown or truncated id gives null."""
        tokens = self._tokens
        return apply_text_udf(
            lambda encoded: _decode(encoded, tokens.value),
            "binary",
            coalesce(ids, lit(b"")),
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """The ranks of the tokens that are left when the lowest-ranked pair of neighbours is merged again and again.

    Tokens are a linked list over the places where they start. A segment tree has a leaf for each
    place, with the rank of the pair that starts there and then the place itself, so that its root
    names the leftmost pair of lowest rank. A merge changes three leaves.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def get_pair_priority(start: int) -> int:
        right_start = next_start[start]
        rank = (
            ranks.get(word[start : next_start[right_start]])
            if right_start < size
            else None
        )
        return _NO_MERGE if rank is None else rank * size + start

    def update_leaf(offset: int, value: int) -> None:
        node = size + offset
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    tree = [_NO_MERGE] * size + list(map(get_pair_priority, range(size)))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while size and tree[1] != _NO_MERGE:
        start = tree[1] % size
        right_start = next_start[start]
        next_start[start] = next_start[right_start]
        prev_start[next_start[start]] = start
        update_leaf(right_start, _NO_MERGE)
        if start:
            update_leaf(prev_start[start], get_pair_priority(prev_start[start]))
        update_leaf(start, get_pair_priority(start))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


class _Encoder(TokenCache[str]):
    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        super().__init__()
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self._too_new = _find_newly_assigned_characters()

    def encode(self, texts: list[bytes]) -> pa.Array:
        words = (self._split(text.decode(errors="replace")) for text in texts)
        return pa.array(map(self.encode_words, words), pa.binary())

    def encode_word(self, word: str) -> bytes:
        return pack_ids(merge_bytes(word.encode(), self._ranks))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._splitter.findall(text)
        masked = "".join(
            _UNASSIGNED_CHARACTER if character in self._too_new else character
            for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]


def _find_newly_assigned_characters() -> frozenset[str]:
    """Return Unicode characters known to ``regex`` but not yet to Arrow. tiktoken also splits these as unassigned."""
    printable = regex.findall(
        r"[^\p{C}\p{Z}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return frozenset(
        compress(printable, pc.invert(pc.utf8_is_printable(printable)).to_pylist())
    )


def _decode(encoded: list[bytes], tokens: pa.Array) -> pa.Array:
    counts, remainders = np.divmod(np.fromiter(map(len, encoded), np.int64), ID_BYTES)
    ids = np.concatenate(
        [
            np.frombuffer(data, "<u4", count)
            for data, count in zip(encoded, counts, strict=True)
        ]
    )
    decoded = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(counts), decoded, mask=pa.array(remainders > 0)
        ),
        b"",
    )
