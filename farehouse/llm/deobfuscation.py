"""Deobfuscation of words disguised by leetspeak, homoglyphs, spacing or repeated characters.

Obfuscation is modeled as a noisy channel. Each candidate span is expanded into a lattice of possible
letters, and the Viterbi algorithm finds the decoding that maximizes the product of the channel
probability and the probability under a character n-gram model of the corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.batches import iter_chunks
from farehouse.llm.counters import SparseCounts, sum_counters
from farehouse.llm.frames import encode_utf8
from farehouse.llm.words import (
    Words,
    bytes_and_offsets,
    positions_within_runs,
    top_bits,
)

COUNTER_BITS = 22

# Maps leetspeak digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Maps Cyrillic, then Greek, letters to the Latin letters they resemble in upper or lower case.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True)),
    **dict(zip("αβεικορτυχ", "abeikoptux", strict=True)),
}

# Channel costs, in nats, for each way of decoding a character other than keeping a letter unchanged.
_LEET_COST = 1.0
_LITERAL_COST = 4.0
_SPACING_COST = 0.2
_BREAK_COST = 2.0
_REPEAT_COST = 0.5
_SPLIT_COST = 6.0

_NGRAM_ORDER = 5
_PRIOR_WEIGHT = 8.0
_CHUNK_BYTES = 4 << 20
_CACHED, _LONGEST_CACHED = 1 << 16, 64
_NGRAM_CACHE_BITS = 18
_LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_NGRAM_ORDER + 1)], np.uint64
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BOUNDARY = " "
_MARKS = "!*|+"

_SYMBOL_PATTERN = f"[{re.escape(''.join(LEET_SUBSTITUTIONS))}]"
_LETTER_PATTERN = r"[^\W\d_]"
_GLYPH_PATTERN = f"(?:{_LETTER_PATTERN}|{_SYMBOL_PATTERN})"
_HOMOGLYPH_PATTERN = f"[{''.join(HOMOGLYPHS)}]"
_TRAILING_SYMBOLS_PATTERN = r"(?:!++|[$*|+@]{3,}+)(?!\w)"
_OBFUSCATION_PATTERN = re.compile(
    rf"""(?<!{_GLYPH_PATTERN})(?:
        {_GLYPH_PATTERN}(?:[ .\-_*/~]+{_GLYPH_PATTERN}(?![^\W_]|[@$])){{2,}}                          # s p a c e d
      | {_LETTER_PATTERN}++(?:[.\-_~](?:{_LETTER_PATTERN}++(?:(?!{_TRAILING_SYMBOLS_PATTERN}){_SYMBOL_PATTERN}++)?+)++)++      # bro-ken
      | (?={_LETTER_PATTERN}++(?!{_TRAILING_SYMBOLS_PATTERN}){_SYMBOL_PATTERN}|{_SYMBOL_PATTERN}++{_LETTER_PATTERN}                    # l33t
          |{_SYMBOL_PATTERN}{{2}}                                                             # 1337
          |{_LETTER_PATTERN}*?(?:[a-z]{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}[a-z])                                   # two alphabets
          |{_LETTER_PATTERN}*?({_LETTER_PATTERN})\1\1){_GLYPH_PATTERN}++                                      # looong
    )""",
    re.VERBOSE,
)
_INVISIBLE_PATTERN = re.compile(r"[\xad\u200b-\u200d\u2060\ufeff]")
_PUNCTUATION_PATTERN = re.compile(
    r"[\xa1-\xbf\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
)
_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x80)] + [True])
_IS_LEET = np.array([chr(code) in LEET_SUBSTITUTIONS for code in range(0x80)] + [False])
_IS_SEPARATOR = np.array([chr(code) in ".-_~" for code in range(0x80)] + [False])
_IS_HOMOGLYPH = np.array([chr(code) in HOMOGLYPHS for code in range(0x500)] + [False])
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class CharacterModel:
    """Language model over hashed counts of within-word n-grams of up to five bytes. Spaces mark word boundaries."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self._shift = 65 - len(counts).bit_length()

    def restore(self, data: bytes) -> str:
        """Normalize and lowercase UTF-8 text, replacing each candidate span with its most likely decoding.

        Candidates are words that contain leetspeak, mix Latin letters with homoglyphs, repeat a letter three
        times in a row or are split by one of ``.-_~``; runs of three or more isolated characters; and
        adjacent words that are far more likely when joined. All other text is only normalized.
        """
        text = normalize_text(data)
        lines = text.split("\n")
        for line_index in _find_candidate_lines(text):
            lines[line_index] = _OBFUSCATION_PATTERN.sub(
                self._reading, lines[line_index]
            )
        return self._rejoined("\n".join(lines).encode())

    def _reading(self, match: re.Match[str]) -> str:
        span = match[0]
        decoded = (
            self._decode_short(span)
            if len(span) <= _LONGEST_CACHED
            else self.decode(span)
        )
        # A span without letters must decode entirely to a word; otherwise keep it as a number or symbol.
        is_word = _has_letter(decoded) and LEET_SUBSTITUTIONS.keys().isdisjoint(
            decoded.strip(_MARKS)
        )
        return decoded if is_word or _has_letter(span) else span

    def _rejoined(self, data: bytes) -> str:
        """Rejoin split words by decoding each run of fragments separated by potentially spurious spaces."""
        letters = data.translate(_LETTERS_ONLY_TABLE) + b" "
        runs = []
        for space in self._doubtful_spaces(data).tolist():
            start = (
                runs.pop()[0]
                if runs and runs[-1][1] == space
                else letters.rfind(b" ", 0, space) + 1
            )
            runs.append((start, letters.find(b" ", space + 1)))
        parts, offset = [], 0
        for start, end in runs:
            parts += [
                data[offset:start].decode(),
                self._cheapest(_build_fragment_lattice(data[start:end].decode())),
            ]
            offset = end
        return "".join([*parts, data[offset:].decode()])

    def _doubtful_spaces(self, data: bytes) -> np.ndarray:
        """Return offsets of spaces between letters whose removal cuts the local model cost by over ``_SPLIT_COST``."""
        padded = b" " * _NGRAM_ORDER + data + b" " * _NGRAM_ORDER
        codes, letters = (
            np.frombuffer(buffer, np.uint8)
            for buffer in (padded, padded.translate(_LETTERS_ONLY_TABLE))
        )
        spaces = 1 + np.flatnonzero(
            (codes[1:-1] == 0x20) & (letters[:-2] != 0x20) & (letters[2:] != 0x20)
        )
        offsets = np.arange(1, _NGRAM_ORDER)[:, None]
        # Gather the context bytes on both sides of each space, zeroing those past the nearest word boundary.
        before, after = contexts = letters[
            spaces + np.array([-offsets, offsets])
        ].astype(np.uint64)
        for step in range(1, _NGRAM_ORDER - 1):
            contexts[:, step] *= contexts[:, step - 1] > 0x20
        ngrams = np.empty((_NGRAM_ORDER, 2, len(spaces)), np.uint64)
        ngrams[0, 0], ngrams[0, 1] = 0x20, (
            before * (_LOW_BYTE_MASKS[: _NGRAM_ORDER - 1, None] + 1)
        ).sum(axis=0)
        for step, byte in enumerate(after):
            ngrams[step + 1] = (
                ngrams[step] << 8 & _LOW_BYTE_MASKS[_NGRAM_ORDER] | byte
            ) * (byte > 0)
        ngrams[0, 0], ngrams[0, 1] = ngrams[0, 1] << 8 | 0x20, 0
        costs = self._gram_costs(ngrams)
        savings = (costs[:, 0] - costs[:, 1]).cumsum(axis=0)
        return spaces[savings[1:].max(axis=0) > _SPLIT_COST] - _NGRAM_ORDER

    @cached_property
    def _known_grams(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(1 << _NGRAM_CACHE_BITS, np.uint64), np.zeros(
            1 << _NGRAM_CACHE_BITS
        )

    def _gram_costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ``step`` cost of each big-endian n-gram's last byte given its prefix. A zero n-gram costs 0."""
        cached_ngrams, cached_costs = self._known_grams
        slots = top_bits(ngrams * np.uint64(_HASH_MULTIPLIER), _NGRAM_CACHE_BITS)
        costs = cached_costs.take(slots)
        is_miss = cached_ngrams.take(slots) != ngrams
        uncached, slots = ngrams[is_miss], slots[is_miss]
        suffixes = uncached & _LOW_BYTE_MASKS[1:, None]
        buckets = top_bits(
            np.array([suffixes >> 8, suffixes]) * np.uint64(_HASH_MULTIPLIER),
            64 - self._shift,
        )
        context_counts, ngram_counts = self._counts.take(buckets).astype(float) * (
            uncached > _LOW_BYTE_MASKS[:-1, None]
        )
        probability = 1 / 256
        for count, total in zip(
            np.minimum(context_counts, ngram_counts),
            context_counts + _PRIOR_WEIGHT,
            strict=True,
        ):
            probability = (count + _PRIOR_WEIGHT * probability) / total
        costs[is_miss] = new_costs = -np.log(probability)
        cached_ngrams[slots] = uncached
        is_stored = cached_ngrams[slots] == uncached
        cached_costs[slots[is_stored]] = new_costs[is_stored]
        return costs

    @lru_cache(_CACHED)
    def _decode_short(self, span: str) -> str:
        return self.decode(span)

    def decode(self, span: str) -> str:
        """Return the text of the lowest-cost path through the lattice of ``span``."""
        return self._cheapest(build_lattice(span))

    def _cheapest(self, lattice: Iterable[list[tuple[str, float]]]) -> str:
        """Run Viterbi decoding over ``lattice``, using n-gram contexts as states."""
        paths: dict[bytes, tuple[float, tuple | None]] = {
            _WORD_BOUNDARY.encode(): (0.0, None)
        }
        for candidates in lattice:
            next_paths: dict[bytes, tuple[float, tuple | None]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for character, channel_cost in candidates:
                    model_cost, state = self.step(context, character)
                    cost = path_cost + channel_cost + model_cost
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (backpointer, character))
            paths = next_paths
        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0]
                + self.step(context, _WORD_BOUNDARY)[0],
            )
        ]
        reversed_characters = []
        while backpointer:
            backpointer, character = backpointer
            reversed_characters.append(character)
        return "".join(reversed(reversed_characters))

    @lru_cache(_CACHED)
    def step(self, context: bytes, character: str) -> tuple[float, bytes]:
        """Return the cost of emitting ``character`` (possibly empty) after ``context``, and the next context.

        Any non-letter character ends the word.
        """
        if character and not character.isalpha():
            boundary = _WORD_BOUNDARY.encode()
            return (
                0.0
                if context == boundary
                else -log(self._probability(context, boundary))
            ), boundary
        cost = 0.0
        for byte in character.encode():
            cost -= log(self._probability(context, bytes([byte])))
            context = (context + bytes([byte]))[1 - _NGRAM_ORDER :]
        return cost, context

    def _probability(self, context: bytes, byte: bytes) -> float:
        """Estimate P(byte | context) by interpolating n-gram orders, giving frequent contexts more weight."""
        probability = 1 / 256
        for start in range(len(context), -1, -1):
            context_count = self._count(context[start:])
            ngram_count = min(context_count, self._count(context[start:] + byte))
            probability = (ngram_count + _PRIOR_WEIGHT * probability) / (
                context_count + _PRIOR_WEIGHT
            )
        return probability

    def _count(self, ngram: bytes) -> float:
        return self._counts.item(
            int.from_bytes(ngram) * _HASH_MULTIPLIER % 2**64 >> self._shift
        )


def fit_character_model(
    documents: DataFrame, counter_bits: int = COUNTER_BITS
) -> CharacterModel:
    """Fit a character n-gram model on all documents, using ``2 ** counter_bits`` four-byte hashed counters."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[SparseCounts]:
        counts = np.zeros(1 << counter_bits, np.int64)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            for ngrams, ngram_counts in _iter_ngram_counts(
                extract_alphabetic_words(
                    [normalize_text(text) for text in chunk["text"].to_pylist()]
                )
            ):
                np.add.at(
                    counts,
                    top_bits(ngrams * np.uint64(_HASH_MULTIPLIER), counter_bits),
                    ngram_counts,
                )
        nonzero_indices = np.flatnonzero(counts)
        yield nonzero_indices, counts[nonzero_indices]

    texts = documents.select(encode_utf8().alias("text"))
    return CharacterModel(
        sum_counters(
            texts, count_ngrams, counter_bits, lambda counts: counts.astype(np.float32)
        )
    )


def normalize_text(data: bytes) -> str:
    """Decode UTF-8 text, apply NFKC normalization, remove invisible characters and lowercase the result."""
    text = data.decode(errors="replace")
    return (
        text
        if text.isascii()
        else _INVISIBLE_PATTERN.sub("", unicodedata.normalize("NFKC", text))
    ).lower()


def extract_alphabetic_words(texts: list[str]) -> Words:
    """Tokenize each text into runs of letters."""
    cleaned_texts = (
        text if text.isascii() else _PUNCTUATION_PATTERN.sub(" ", text)
        for text in texts
    )
    return Words(
        [text.encode().translate(_LETTERS_ONLY_TABLE) for text in cleaned_texts]
    )


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate decodings and their channel costs. An empty candidate is a deletion."""
    has_letter = _has_letter(span)
    for previous, character in zip(" " + span, span, strict=False):
        if character in HOMOGLYPHS:
            candidates = [(character, 0.0), (HOMOGLYPHS[character], _LEET_COST)]
        elif character.isalpha():
            candidates = [(character, 0.0)]
        elif character in LEET_SUBSTITUTIONS:
            is_repeated_symbol = character == previous and (
                has_letter or character in _MARKS
            )
            candidates = [(character, 0.0 if is_repeated_symbol else _LITERAL_COST)]
            candidates += [
                (letter, _LEET_COST) for letter in LEET_SUBSTITUTIONS[character]
            ]
        else:
            candidates = [(character, _BREAK_COST)]
        if character in " .-_*/~":
            candidates.append(("", _SPACING_COST))
        elif character == previous:
            candidates.append(("", _REPEAT_COST + _LITERAL_COST * (not has_letter)))
        yield candidates


def _build_fragment_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield a lattice in which the spaces between fragments can be deleted.

    Deletion is costly because spaces are nearly always intended, especially next to a one-letter word ("a long").
    """
    fragments = span.split(" ")
    for previous, fragment in zip(["", *fragments], fragments, strict=False):
        if previous:
            yield [
                (" ", 0.0),
                ("", _SPLIT_COST * (2 if 1 in (len(previous), len(fragment)) else 1)),
            ]
        yield from ([(character, 0.0)] for character in fragment)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _find_candidate_lines(text: str) -> set[int]:
    """Return the indices of lines that may be obfuscated. This prefilter is much cheaper than the full regex."""
    codes = np.frombuffer(f" {text}    ".encode("utf-32-le"), np.int32)
    is_letter = _IS_LETTER.take(codes, mode="clip")
    is_isolated = is_letter[1:-1] & ~(is_letter[:-2] | is_letter[2:])
    is_repeat = codes[1:] == codes[:-1]
    letter_positions = is_letter[1:-1].nonzero()[0]
    is_spaced = is_isolated.copy()
    is_spaced[letter_positions[:-1]] &= is_isolated[letter_positions[1:]]
    is_split = (
        is_letter[:-2] & _IS_SEPARATOR.take(codes[1:-1], mode="clip") & is_letter[2:]
    )
    masks = [
        _IS_LEET.take(codes[1:], mode="clip"),
        is_repeat[1:-1] & is_repeat[2:],
        is_spaced,
        is_split,
    ]
    if not text.isascii():
        is_homoglyph = _IS_HOMOGLYPH.take(codes, mode="clip")
        is_latin = is_letter & (codes < 0x80)
        masks.append(is_homoglyph[1:-1] & (is_latin[:-2] | is_latin[2:]))
    positions = np.concatenate([mask.nonzero()[0] for mask in masks])
    return set((codes[1:] == ord("\n")).nonzero()[0].searchsorted(positions).tolist())


def _iter_ngram_counts(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vocabulary's n-grams as big-endian integers, with their counts, for each order from zero up."""
    vocabulary, word_ids = words.vocabulary
    data, offsets = bytes_and_offsets(vocabulary)
    lengths = np.diff(offsets) + 1
    padded = np.pad(
        np.insert(data, offsets[1:], 0x20), (_NGRAM_ORDER, 0), constant_values=0x20
    ).astype(np.uint64)
    positions = positions_within_runs(lengths)
    counts = np.repeat(np.bincount(word_ids), lengths)
    ngrams = np.zeros(len(positions), np.uint64)
    yield np.zeros(1, np.uint64), counts.sum(keepdims=True)
    for lag in range(_NGRAM_ORDER):
        ngrams = ngrams | padded[_NGRAM_ORDER - lag : len(padded) - lag] << np.uint64(
            8 * lag
        )
        within_word = positions + 1 >= lag
        yield ngrams[within_word], counts[within_word]
