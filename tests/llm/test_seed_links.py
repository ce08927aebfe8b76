"""Tests for first-occurrence links and excerpt requests against a dict-based reference and hand-computed values."""

import random

import numpy as np
import pytest

from farehouse.llm import seed_links
from farehouse.llm.seed_links import link_to_first_occurrences, build_excerpt_requests

FIRST_OCCURRENCE_TYPE = (
    "struct<id long, digest long, place int, context_start int, context_end int>"
)
LINKS_SCHEMA = f"id long, digest long, place int, first {FIRST_OCCURRENCE_TYPE}"


def test_links_seeds_to_first_occurrence_within_and_across_partitions(spark):
    def extract_byte_seeds(batch):
        rows = [
            (row["id"], row["digest"], *seed)
            for row in batch.to_pylist()
            for seed in enumerate(row["text"])
        ]
        ids, digests, positions, seeds = np.array(rows, np.int64).reshape(-1, 4).T
        position_columns = dict.fromkeys(
            ["place", "context_start", "context_end"], positions.astype(np.int32)
        )
        return {
            "id": ids,
            "digest": digests,
            "seed": seeds - 128 << 56,
            **position_columns,
        }

    rng = random.Random(0)
    rows = [
        (
            rng.randint(-9, 9),
            rng.getrandbits(64) - 2**63,
            rng.randbytes(rng.randint(0, 40)),
        )
        for _ in range(60)
    ]
    first_occurrences, expected = {}, []
    for doc_id, digest, text in sorted(rows):
        for position, seed in enumerate(text):
            first_occurrence = first_occurrences.setdefault(
                seed, (doc_id, digest, position, position, position)
            )
            if first_occurrence[:2] != (doc_id, digest):
                expected.append((doc_id, digest, position, first_occurrence))
    texts_df = spark.createDataFrame(
        rows, "id long, digest long, text binary"
    ).repartition(5)
    assert (
        sorted(link_to_first_occurrences(texts_df, extract_byte_seeds, 0).collect())
        == expected
    )


def test_seed_shared_by_all_documents_does_not_skew_buckets():
    digests = np.random.default_rng(0).integers(-(2**63), 2**63, 3200)
    seeds = {
        "seed": np.full(3200, 7),
        "id": np.arange(3200),
        "digest": digests,
        "place": np.zeros(3200, np.int32),
    }
    bucket_sizes = (
        seed_links._pack_occurrences(seeds, 32)["seed"].value_lengths().to_pylist()
    )
    assert sum(bucket_sizes) == 3200 and max(bucket_sizes) < 200


@pytest.mark.parametrize("least_spread", [0, 15])
def test_merges_links_with_overlapping_contexts_into_one_excerpt(spark, least_spread):
    links = [
        (5, 0, 10, (1, 0, 130, 300, 900)),
        (5, 0, 20, (1, 0, 120, 200, 800)),
        (5, 0, 30, (1, 0, 330, 900, 1500)),
        (5, 0, 40, (1, 0, 531, 1501, 2000)),
        (5, 0, 90, (1, 9, 7, 0, 600)),
        (5, 0, 141, (2, 0, 8, 0, 700)),
        (6, 0, 150, (2, 0, 9, 0, 700)),
    ]
    clustered_requests = [
        (5, 0, 1, 0, 200, 1500, [10, 20, 30], [110, 100, 310]),
        (5, 0, 1, 0, 1501, 2000, [40], [100]),
        (5, 0, 1, 9, 0, 600, [90], [7]),
    ]
    isolated_requests = [
        (5, 0, 2, 0, 0, 700, [141], [8]),
        (6, 0, 2, 0, 0, 700, [150], [9]),
    ]
    actual = build_excerpt_requests(
        spark.createDataFrame(links, LINKS_SCHEMA), 50, least_spread, 0
    ).collect()
    assert sorted(actual) == (
        clustered_requests if least_spread else clustered_requests + isolated_requests
    )
