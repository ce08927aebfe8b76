"""Near-duplicate detection by 64-bit SimHash fingerprints, joined on Golay-code keys."""

from __future__ import annotations

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from farehouse.llm import golay
from farehouse.llm.batches import apply_text_udf
from farehouse.llm.frames import (
    KEY_COLUMNS,
    document_key,
    skew_join,
    store,
    encode_utf8,
)
from farehouse.operators.graphs import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
_FINGERPRINTS_PER_PART = 512


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no false
    negatives. A component's id is its lowest document id, and is null only if all its ids are. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Duplicate rows are preserved,
    other columns are ignored, and empty input yields no rows.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("root.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the earliest document of each component, with all its columns. If its row is duplicated, keep one."""
    roots = _assign_components(documents, shingle_words, max_distance).filter(
        "id = root.id AND digest = root.digest"
    )
    rows = documents.select(*document_key(), struct("*").alias("row")).dropDuplicates(
        list(KEY_COLUMNS)
    )
    return rows.join(
        roots.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_semi"
    ).select("row.*")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a long: the bits set in the XXH64 of more than half its word shingles.

    ASCII letters are lowercased. A text with too few words is one shingle, and one without words yields zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data.lower().split(), shingle_words)
                for data in texts
            ],
            pa.int64(),
        )

    return apply_text_udf(compute_fingerprints, "long", encode_utf8(text))


def find_similar_pairs(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``source``, ``target`` pairs of ``node`` values whose ``fingerprint`` is distinct but close.

    Each fingerprint is split into a ring of more than ``max_distance`` segments. By the pigeonhole
    principle, some segment then matches exactly while the next differs in at most one bit. A join key is
    thus one exact segment plus a Golay codeword for the next: the nearest codeword on the indexed side, and
    each one within four bits on the probe side. This gives 33 or 34 key bits instead of a segment's 21 or 22.

    A pair is emitted once per shared key. Skewed keys are split across tasks.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    indexed = _keys(nodes, max_distance, golay.COVERING_RADIUS).toDF(
        "key", "target", "target_bits"
    )
    probes = _keys(nodes, max_distance, golay.COVERING_RADIUS + 1).toDF(
        "key", "source", "source_bits"
    )
    return (
        skew_join(indexed, probes, "key", "target_bits", _FINGERPRINTS_PER_PART)
        .filter(
            f"source_bits < target_bits AND bit_count(source_bits ^ target_bits) <= {max_distance}"
        )
        .select("source", "target")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``fingerprint``, with ``root`` identifying its component's earliest row.

    Rows with the same fingerprint collapse into one graph node, so duplicates add no edges.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = store(documents.select(*document_key(), "doc_id", fingerprint))
    nodes = store(
        rows.groupBy("fingerprint").agg(
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("node")
        )
    )
    components = connected_components(find_similar_pairs(nodes, max_distance))
    roots = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("root")
    )
    return rows.join(store(roots), "fingerprint")


def _keys(nodes: DataFrame, max_distance: int, radius: int) -> DataFrame:
    num_segments = max(3, max_distance + 1)
    segments = [
        shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segment_pairs = [
        struct(
            (segments[i - 1] * num_segments + i).alias("exact"),
            segments[i].alias("fuzzy"),
        )
        for i in range(num_segments)
    ]
    decoded = golay.explode_nearby_codewords(
        nodes.select("*", inline(array(*segment_pairs))), "fuzzy", radius
    )
    return decoded.select(
        shiftleft("exact", golay.INDEX_BITS) + col("codeword"), "node", "fingerprint"
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)
