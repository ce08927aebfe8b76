"""Tests for SimHash near-deduplication, checked against brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from farehouse.llm import golay, queries, simhash
from farehouse.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    read_document_rows,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "Two Words"),
    (2, "two\n words"),
    (3, "a b c a b c a"),
    (4, "É"),
    (5, "é"),
]
ROWS += [
    (10 + edits, generate_text(0, 900) + " " + generate_text(1, 6 * edits))
    for edits in range(30)
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_simhash_dedup(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    for (doc_id, _), fingerprint, label in zip(
        rows, fingerprints, components, strict=True
    ):
        ids = [
            row[0]
            for row, other in zip(rows, components, strict=True)
            if other == label and row[0] is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def test_query_matches_brute_force(spark, small_dir):
    actual = queries.near_duplicate_components(spark, small_dir).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_simhash_dedup(read_document_rows(small_dir))
    )


def test_edge_cases_and_transitive_duplicates_match_brute_force(strained_spark):
    actual = find_near_duplicates(
        with_conflicting_columns(make_documents_df(strained_spark, ROWS), "fingerprint")
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_simhash_dedup(ROWS))


def test_keeps_one_complete_row_per_component(spark):
    actual = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    ).collect()
    component_ids = {row[2] for row in brute_force_simhash_dedup(ROWS)} - {None}
    assert to_multiset(actual, "doc_id") == to_multiset(
        (doc_id,) for doc_id in [*component_ids, None, None, 9002]
    )
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_similar_pairs_with_skewed_blocking_keys(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_FINGERPRINTS_PER_PART", 50)
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    bit_flips = [
        bits for weight in range(3) for bits in combinations(range(64), weight)
    ]
    fingerprints = {
        centre ^ sum(1 << bit for bit in bits) for bits in bit_flips if distance < 3
    }
    for _ in range(300):
        other = rng.getrandbits(64)
        fingerprints |= {
            other,
            other ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4))),
        }
    nodes = [(f"{bits:x}", bits - (bits >> 63 << 64)) for bits in fingerprints]
    actual = (
        find_similar_pairs(
            spark.createDataFrame(nodes, "node string, fingerprint long"), distance
        )
        .distinct()
        .collect()
    )
    expected = {
        frozenset((f"{a:x}", f"{b:x}"))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }
    assert set(map(frozenset, actual)) == expected


def test_golay_finds_one_codeword_within_radius_3_and_one_or_six_within_radius_4(spark):
    words_df = spark.range(0, 2**23, 997)
    for radius, expected in ((3, {1}), (4, {1, 6})):
        counts = (
            golay.explode_nearby_codewords(words_df, "id", radius)
            .distinct()
            .groupBy("id")
            .count()
            .collect()
        )
        assert len(counts) == words_df.count()
        assert {row["count"] for row in counts} == expected


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
