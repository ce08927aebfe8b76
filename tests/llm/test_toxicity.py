"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from itertools import product

import pytest

from farehouse.llm import queries
from farehouse.llm.deobfuscation import build_lattice
from farehouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    restore_texts,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    compute_holdout_error_rates,
    make_labelled_corpus,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "loser", "fool", "stupid"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "!DIOT": "idiot",
    "10$3r": "loser",
    "f00l": "fool",
    "fooooool": "fool",
    "stuuuupiiid": "stupid",
    "st*pid": "stupid",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "5-7-u-p-1-d": "stupid",
    "stu-pid": "stupid",
    "id.i_ot": "idiot",
    "stu pid": "stupid",
    "st up id": "stupid",
    "1di ot": "idiot",
    "i - d - i - o - t": "idiot",
    "f ... o ... o ... l": "fool",
    "l\u043es\u0435r": "loser",
    "\u0399D1\u039fT": "idiot",
    "\uff49di\u200bot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_text(seed, 80), 0) for seed in range(400)]
    toxic = [
        (f"{generate_text(seed, 40)} {INSULTS[seed % 4]} {generate_text(-seed, 40)}", 1)
        for seed in range(400, 480)
    ]
    return fit_toxicity_model(*make_labelled_corpus(spark, clean + toxic, "toxic"))


def test_query_has_low_error_rates_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    false_positive_rate, false_negative_rate = compute_holdout_error_rates(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert false_positive_rate <= 0.01
    # Allow for the 6% that are labelled toxic even though their corrupted text no longer contains an insult.
    assert false_negative_rate <= 0.09


def test_restores_and_detects_obfuscated_words_at_end_of_long_text(spark, model):
    df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20_000)}: {word}, kalo.")
            for doc_id, word in enumerate(OBFUSCATED_INSULTS)
        ],
    )
    actual = (
        score_toxicity(restore_texts(df, model.characters), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.restored.rpartition(": ")[2] for row in actual] == [
        f"{word}, kalo." for word in OBFUSCATED_INSULTS.values()
    ]
    assert min(row.score for row in actual) > 0.5


def test_restores_words_without_letters_and_preserves_numbers(spark):
    clean = [(generate_text(seed, 80), 0) for seed in range(400)]
    toxic = [
        (f"{generate_text(seed, 40)} ass {generate_text(-seed, 40)}", 1)
        for seed in range(400, 440)
    ]
    model = fit_toxicity_model(*make_labelled_corpus(spark, clean + toxic, "toxic"))
    texts = [f"kalo {word}, mine".encode() for word in ("@$$", "455", "4 5 5")]
    assert set(map(model.characters.restore, texts)) == {"kalo ass, mine"}
    assert model.scores(texts).min() > 0.5
    numeric_text = "kalo 1000, $25.99, 2024-11-30 *** mine"
    assert model.characters.restore(numeric_text.encode()) == numeric_text


def test_does_not_merge_adjacent_plain_words(model):
    assert (
        len(model.characters.restore(generate_text(9999, 5000).encode()).split())
        == 5000
    )


@pytest.mark.parametrize(
    "text",
    ["kalo mine, 1984 - suta!", "fool!!! 3 + 4", "中文 é ka é", "сор fool-idiot"],
)
def test_plain_text_is_unchanged(model, text):
    assert model.characters.restore(text.encode()) == text


@pytest.mark.parametrize(
    "stretch", ["1d10t", "k4l0m1", "l o 5 3", "fo0ool", "m*n*!", "f\u043e-ol"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def compute_path_cost(path):
        total, context = 0.0, b" "
        for output, channel_cost in [*path, (" ", 0.0)]:
            model_cost, context = model.characters.step(context, output)
            total += channel_cost + model_cost
        return total

    best_path = min(product(*build_lattice(stretch)), key=compute_path_cost)
    assert model.characters.decode(stretch) == "".join(
        output for output, _ in best_path
    )


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "you iddiot"), (2, "LOSER!")]),
        "score",
    )
    actual = drop_toxic(df, model).collect()
    assert to_multiset(actual, "doc_id", "text", "score") == to_multiset(
        (*row, "score") for row in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(actual)
    assert all(0 <= row.score <= 1 for row in score_toxicity(df, model).collect())


def test_model_fit_on_empty_corpus_scores_neutral_and_drops_no_rows(spark):
    untrained_model = fit_toxicity_model(*make_labelled_corpus(spark, [], "toxic"))
    df = make_documents_df(spark, [(1, "1d10t")])
    assert score_toxicity(df, untrained_model).first().score == 0.5
    assert drop_toxic(df, untrained_model).count() == 1
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []
