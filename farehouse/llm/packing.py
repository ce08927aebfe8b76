"""Tokenize documents and pack them into training sequences with little padding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    reduce,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from tokenizers import Tokenizer

from farehouse.llm.batches import Columns, map_chunks
from farehouse.llm.bins import assign_bins, compute_size_histogram
from farehouse.llm.frames import KEY_COLUMNS, document_key, store, encode_utf8
from farehouse.llm.nnls import plan_windows
from farehouse.llm.token_cache import ID_BYTES, TokenCache, pack_ids

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

_PIECE_SCHEMA = "id long, digest long, doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    seq_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    max_depth: int = 3,
) -> DataFrame:
    """Tokenize each document, split it into pieces and assign each piece a sequence and offset.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``. Sequences are numbered from 0, hold at most
    ``seq_length`` tokens and have no gaps. ``eos_id`` is appended to every document, so a null or empty text
    has one token. Only documents longer than ``seq_length`` are split, into full-length pieces and a remainder.
    Null document ids are preserved, duplicate rows are packed separately, and other columns are ignored.

    ``tokenizer_path`` is a Hugging Face ``tokenizers`` file, which only needs to be readable on the driver.
    Packing is planned from the histogram of piece lengths, using combinations of up to ``max_depth`` pieces;
    see ``plan_windows``. The result is independent of the input partitioning.
    """
    if seq_length < 1 or max_depth < 1:
        raise ValueError("The window and the depth must be positive.")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        _LazyTokenizer(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        eos_bytes = pack_ids([eos_id])
        return _split_into_pieces(
            batch,
            [
                broadcast_tokenizer.value.encoder.encode(text) + eos_bytes
                for text in batch["text"].to_pylist()
            ],
            seq_length,
        )

    texts = documents.select(
        *document_key(), col("doc_id").cast("long"), encode_utf8().alias("text")
    )
    pieces = map_chunks(texts, tokenize_and_split, _PIECE_SCHEMA)
    pieces = store(pieces.withColumn("serial", monotonically_increasing_id()))
    sort_columns = [*KEY_COLUMNS, "start", "serial"]
    items = pieces.select(col("length").alias("size"), *sort_columns)
    assignments = assign_bins(
        items,
        plan_windows(compute_size_histogram(items), seq_length, max_depth),
        sort_columns,
    )
    return pieces.join(
        assignments.select("serial", col("bin").alias("sequence_id"), "offset"),
        "serial",
    ).drop("serial", *KEY_COLUMNS)


def assemble_sequences(
    pieces: DataFrame, seq_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``tokens``, ``piece_offsets`` and ``ids``. ``ids`` is padded to ``seq_length``
    unless the token count, ``tokens``, is a power of two.
    """
    token_count = col("tokens")
    sorted_pieces = col("pieces")
    pad_count = (
        when(bit_count(token_count) == 1, 0)
        .otherwise(seq_length - token_count)
        .cast("int")
    )
    pad_bytes = unhex(repeat(lit(pack_ids([pad_id]).hex()), pad_count))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            token_count,
            sorted_pieces["offset"].alias("piece_offsets"),
            concat(
                reduce(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)),
                pad_bytes,
            ).alias("ids"),
        )
    )


@dataclass
class _LazyTokenizer:
    """A serialized tokenizer that each Python worker parses on first use."""

    definition: str

    @cached_property
    def encoder(self) -> _CachingEncoder:
        return _CachingEncoder(self.definition)


class _CachingEncoder(TokenCache[bytes]):
    """An encoder that caches token ids per word if per-word and full-text encoding agree on a probe string.

    They agree for tokenizers that discard whitespace. Other tokenizers fall back to full-text encoding.
    """

    _PROBE = b" Two  words,\n\tand a 3rd qzxjunknown. \r\n"

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = self._prepared_letters()
        self._by_word = self.encode_words(self._PROBE.split()) == self._encode_whole(
            self._PROBE
        )

    def encode(self, text: bytes) -> bytes:
        return (
            self.encode_words(text.split())
            if self._by_word
            else self._encode_whole(text)
        )

    def _encode_whole(self, text: bytes) -> bytes:
        return pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def encode_word(self, word: bytes) -> bytes:
        """Encode one word, using a lookup table where possible.

        The table skips normalization and pre-tokenization, which dominate the tokenizer's run time.
        """
        if word.endswith((b".", b",")) and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        letters = list(map(self._letters.get, word.decode(errors="replace")))
        if None in letters:
            return self._encode_whole(word)
        return pack_ids(
            [token.id for token in self._tokenizer.model.tokenize("".join(letters))]
        )

    def _prepared_letters(self) -> dict[str, str]:
        """Map each Latin letter that doesn't split a word to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        latin_letters = filter(str.isalpha, map(chr, range(0x250)))
        pre_tokenized = {
            letter: pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a")
            )
            for letter in latin_letters
        }
        return {
            letter: parts[0][0][1:-1]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }


def _split_into_pieces(
    batch: pa.RecordBatch, encoded: list[bytes], seq_length: int
) -> Columns:
    token_counts = [len(ids) // ID_BYTES for ids in encoded]
    piece_starts = [
        (row, start)
        for row, count in enumerate(token_counts)
        for start in range(0, count, seq_length)
    ]
    return {
        **{
            name: batch[name].take([row for row, _ in piece_starts])
            for name in (*KEY_COLUMNS, "doc_id")
        },
        "start": [start for _, start in piece_starts],
        "length": [
            min(seq_length, token_counts[row] - start) for row, start in piece_starts
        ],
        "doc_tokens": [token_counts[row] for row, _ in piece_starts],
        "ids": [
            encoded[row][start * ID_BYTES : (start + seq_length) * ID_BYTES]
            for row, start in piece_starts
        ],
    }
