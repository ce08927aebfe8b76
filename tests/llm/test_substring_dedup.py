"""Tests for substring deduplication, using synthetic duplicate passages and an index of all word 50-grams."""

import random
from functools import cache
from itertools import count, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm import queries, seed_search, substring_dedup
from farehouse.llm.chaining import Match, WordOrderFilter, chain_matches, edit_distance
from farehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    read_document_rows,
    generate_text,
    with_conflicting_columns,
)


def make_unique_word_generator():
    counter = count()
    return lambda length: [f"n{next(counter)}é" for _ in range(length)]


def run_substring_dedup(spark, word_lists):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]
    return [
        row.text.split()
        for row in remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    ]


def runs(text, length):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


def test_query_removes_all_shared_50_grams_and_only_modifies_documents_with_duplicates(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    actual = {
        row.doc_id: row
        for row in queries.without_repeated_passages(spark, data_dir).collect()
    }
    seen_ngrams, seen_trigrams = set(), set()
    for doc_id, text in sorted(read_document_rows(data_dir)):
        data, spans = text.encode(), actual[doc_id].removed_spans
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        assert actual[doc_id].text.encode() == b"".join(
            data[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
        )
        assert actual[doc_id].removed_bytes == len(data) - len(
            actual[doc_id].text.encode()
        )
        for start, end in spans:
            removed_trigrams = runs(data[start:end].decode(), 3)
            assert len(data[start:end].split()) >= 50
            assert len(removed_trigrams & seen_trigrams) >= 0.5 * len(removed_trigrams)
        retained_ngrams = runs(actual[doc_id].text, 50) & runs(text, 50)
        assert not retained_ngrams & seen_ngrams
        seen_ngrams |= retained_ngrams
        seen_trigrams |= runs(text, 3)


def test_removes_50_word_duplicates_at_any_offset_and_keeps_49_word_duplicates(
    strained_spark,
):
    unique_words = make_unique_word_generator()
    documents = []
    expected = []
    for i in range(120):
        passage, prefix, suffix = (
            unique_words(49 + i % 2),
            unique_words(i % 7 * 11),
            unique_words(i % 5 * 13),
        )
        original = unique_words(i % 3 * 40) + passage + unique_words(i % 4)
        documents += [
            original,
            prefix + [word.replace("n", "N") for word in passage] + suffix,
        ]
        expected += [original, prefix + suffix if len(passage) == 50 else documents[-1]]
    assert run_substring_dedup(strained_spark, documents) == expected


def test_removes_edited_passages_entirely_and_keeps_text_between_passages(spark):
    unique_words = make_unique_word_generator()
    rng = random.Random(0)
    documents = []
    expected = []
    for _ in range(30):
        first = unique_words(200)
        second = unique_words(60)
        fillers = [unique_words(30) for _ in range(3)]
        edited = list(first)
        for position in range(188, 8, -15):
            edited[position : position + rng.randint(0, 2)] = unique_words(
                rng.randint(0, 2)
            )
        documents += [
            first + unique_words(30) + second,
            fillers[0] + edited + fillers[1] + second + fillers[2],
        ]
        expected += [documents[-2], fillers[0] + fillers[1] + fillers[2]]
    assert run_substring_dedup(spark, documents) == expected


def perturb_all_but_one_seed(passage, unique_words, seed_index):
    """Copy a 55-word passage, replacing every fifth word but preserving the five-word seed at ``5 * seed_index``."""
    replaced_positions = {
        *range(4, 5 * seed_index, 5),
        *range(5 * seed_index + 5, 55, 5),
    }
    return [
        unique_words(1)[0] if position in replaced_positions else word
        for position, word in enumerate(passage)
    ]


def test_removes_edited_passage_with_single_matching_seed(strained_spark):
    unique_words = make_unique_word_generator()
    documents = []
    expected = []
    for seed_index in range(11):
        passage = unique_words(55)
        prefix = unique_words(seed_index * 9)
        suffix = unique_words(seed_index % 3 * 20)
        documents += [
            unique_words(seed_index % 2 * 120) + passage,
            prefix
            + perturb_all_but_one_seed(passage, unique_words, seed_index)
            + suffix,
        ]
        expected += [documents[-2], prefix + suffix]
    assert run_substring_dedup(strained_spark, documents) == expected


def test_detects_duplicate_when_all_seeds_occur_in_earlier_excerpts(spark):
    unique_words = make_unique_word_generator()
    passage = unique_words(70)
    excerpts = [
        unique_words(30) + passage[start : start + 30] + unique_words(30)
        for start in (0, 20, 40)
    ]
    prefixes = [unique_words(20) for _ in range(3)]
    copies = [prefix + passage for prefix in prefixes]
    assert run_substring_dedup(spark, excerpts + copies) == [
        *excerpts,
        copies[0],
        prefixes[1],
        prefixes[2],
    ]


def test_detects_edited_duplicate_when_all_seeds_occur_in_earlier_excerpts(spark):
    unique_words = make_unique_word_generator()
    passage = unique_words(70)
    prefix = unique_words(20)
    earlier_docs = [
        *(
            unique_words(30) + passage[start : start + 30] + unique_words(30)
            for start in (0, 20, 40)
        ),
        unique_words(20) + passage,
    ]
    assert run_substring_dedup(
        spark, [*earlier_docs, prefix + passage[:35] + unique_words(1) + passage[36:]]
    ) == [*earlier_docs, prefix]


def test_detects_duplicate_when_original_follows_its_excerpts_in_same_document(spark):
    unique_words = make_unique_word_generator()
    passage = unique_words(70)
    prefix = unique_words(20)
    original = [
        word
        for start in (0, 20, 40)
        for word in unique_words(30) + passage[start : start + 30] + unique_words(30)
    ] + passage
    assert run_substring_dedup(spark, [original, prefix + passage]) == [
        original,
        prefix,
    ]


def test_detects_duplicate_after_many_excerpts_just_below_min_length(spark):
    unique_words = make_unique_word_generator()
    passage = unique_words(50)
    prefix = unique_words(20)
    excerpts = [
        unique_words(9) + passage[i % 2 :][:49] + unique_words(9) for i in range(60)
    ]
    partial_copies = [
        passage[:start] + unique_words(15) + passage[start + 15 :]
        for start in (5, 17, 30)
    ]
    earlier_docs = [*excerpts, *partial_copies, unique_words(20) + passage]
    assert run_substring_dedup(spark, [*earlier_docs, prefix + passage]) == [
        *earlier_docs,
        prefix,
    ]


def test_keeps_boilerplate_and_periodic_text_only_in_earliest_document(strained_spark):
    unique_words = make_unique_word_generator()
    passage = unique_words(60)
    bodies = [unique_words(10) for _ in range(1500)]
    periodic = ["ha", "ho"] * 10_000
    actual = run_substring_dedup(
        strained_spark,
        [periodic, periodic, *(passage + body + passage for body in bodies)],
    )
    assert actual == [periodic, [], passage + bodies[0] + passage, *bodies[1:]]


@pytest.fixture
def shuffles(monkeypatch):
    """Record each bucket's row count and packed payload size for every shuffle in the exhaustive seed search."""
    shuffle_stats = []
    original_map_buckets = seed_search._map_buckets

    def spy_map_buckets(df, *args):
        payload_col = df.columns[-1]
        sizes_df = df.groupBy("bucket").agg(
            F.count("*").alias("rows"), F.sum(F.length(payload_col)).alias("bytes")
        )
        shuffle_stats.append((payload_col, sizes_df.collect()))
        return original_map_buckets(df, *args)

    monkeypatch.setattr(seed_search, "_map_buckets", spy_map_buckets)
    return shuffle_stats


def test_hot_seed_is_split_across_tasks_without_missing_duplicates(spark, shuffles):
    unique_words = make_unique_word_generator()
    hot_seed = unique_words(5)
    originals = [unique_words(25) + hot_seed + unique_words(25) for _ in range(12_000)]
    copies = [
        perturb_all_but_one_seed(passage, unique_words, 5)
        for passage in originals[::400]
    ]
    assert run_substring_dedup(spark, originals + copies) == originals + [[]] * len(
        copies
    )
    assert max(bucket.rows for _, buckets in shuffles for bucket in buckets) < len(
        originals
    )


def test_seeds_and_sketches_are_shuffled_in_passes_smaller_than_input_text(
    spark, shuffles, monkeypatch
):
    monkeypatch.setattr(seed_search, "_MIN_TURN_BYTES", 1, raising=False)
    unique_words = make_unique_word_generator()
    originals = [unique_words(55) for _ in range(600)]
    copies = [
        perturb_all_but_one_seed(passage, unique_words, i % 11)
        for i, passage in enumerate(originals)
    ]
    assert run_substring_dedup(spark, originals + copies) == originals + [[]] * len(
        copies
    )
    text_bytes = sum(len(" ".join(words).encode()) for words in originals + copies)
    assert (
        max(sum(bucket.bytes for bucket in buckets) for _, buckets in shuffles)
        < text_bytes
    )
    assert [payload_col for payload_col, _ in shuffles].count("sketch") > 1


def test_each_text_is_winnowed_once(spark, monkeypatch):
    winnowed_count = spark.sparkContext.accumulator(0)
    original_seeds = substring_dedup._SubstringSearch.seeds

    def spy_seeds(search, batch):
        winnowed_count.add(len(batch))
        return original_seeds(search, batch)

    monkeypatch.setattr(substring_dedup._SubstringSearch, "seeds", spy_seeds)
    unique_words = make_unique_word_generator()
    passage = unique_words(80)
    prefix = unique_words(20)
    assert run_substring_dedup(spark, [passage, prefix + passage]) == [passage, prefix]
    assert winnowed_count.value == 2


def test_preserves_edge_case_rows_and_removes_very_long_duplicate(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    duplicate_row = (1, " ".join(make_unique_word_generator()(80)))
    rows = [*EDGE_CASE_ROWS, duplicate_row, duplicate_row, (None, f"é\n{long_text}\n")]
    actual = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows), "removed_spans")
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        [*rows[:-1], (None, "é\n\n")]
    )
    assert [row.removed_spans for row in actual if row.removed_bytes] == [
        [(3, 3 + len(long_text))]
    ]
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        unique=True,
    )
)
def test_best_chain_score_matches_quadratic_recurrence(matches):
    def gap_penalty(a, b):
        return 0.25 * (b.start - a.end + b.source_start - a.source_end)

    @cache
    def best_score(match):
        predecessors = [
            prev
            for prev in matches
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        return match.length + max(
            [0, *(best_score(prev) - gap_penalty(prev, match) for prev in predecessors)]
        )

    chains = chain_matches(matches, gap_cost=0.25)
    score = sum(match.length for match in chains[0]) - sum(
        gap_penalty(a, b) for a, b in pairwise(chains[0])
    )
    assert score == max(map(best_score, matches))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=9)] * 2, st.integers(0, 9))
def test_edit_distance_matches_reference_levenshtein(a, b, max_distance):
    @cache
    def distance(i, j):
        if not (i and j):
            return i + j
        return min(
            distance(i - 1, j) + 1,
            distance(i, j - 1) + 1,
            distance(i - 1, j - 1) + (a[i - 1] != b[j - 1]),
        )

    expected = distance(len(a), len(b))
    assert edit_distance(a, b, max_distance) == (
        expected if expected <= max_distance else None
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=8)] * 2, st.integers(1, 6))
def test_word_order_filter_rejects_source_only_if_no_span_reaches_min_score(
    target, source, min_score
):
    def list_spans(words):
        return [
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        ]

    best_score = max(
        len(a) - edit_distance(a, b, 8)
        for a in list_spans(target)
        for b in list_spans(source)
    )
    assert WordOrderFilter(target).shares(source, min_score) == (
        best_score >= min_score
    )


def test_span_removal_uses_shuffled_hash_join_without_sort_or_broadcast(spark, capsys):
    remove_repeated_passages(
        make_documents_df(spark, [(1, generate_text(1, 80)), (2, generate_text(1, 80))])
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan and "Broadcast" not in plan
