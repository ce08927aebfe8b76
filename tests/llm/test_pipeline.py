"""End-to-end tests for the five-stage pipeline, using a corpus with one synthetic case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farehouse.llm.frames import store
from farehouse.sources.datasets import table_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
)


def write_dataset(data_dir, rows, labels):
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    columns = {
        "doc_id": ids,
        "text": texts,
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMNS, "removed_lines"]
    }
    pq.write_table(pa.table(columns), table_path(data_dir, "documents"))
    label_columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "toxic": pa.array(list(labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), table_path(data_dir, "labels"))
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch):
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda rows: results.append(store(rows)) or results[-1],
    )
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path, stage_results):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)}
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 100)} idiot" for doc_id in range(60, 75)
    }
    injected_docs = {
        100: f"{generate_text(100, 100)} 1d10t",
        101: f"{clean_docs[1]} extra\n{generate_text(101, 100)}",
        102: clean_docs[2],
        103: clean_docs[3].replace(" ", "\n", 100).replace("\n", " ", 99),
        104: f"{generate_text(104, 200)} {generate_text(4, 60)}",
    }
    rows = [*(clean_docs | toxic_docs | injected_docs).items(), *EDGE_CASE_ROWS]
    data_dir = write_dataset(
        tmp_path, rows, dict.fromkeys(clean_docs, 0) | dict.fromkeys(toxic_docs, 1)
    )

    pieces = corpus_pipeline.run(spark, data_dir).collect()

    *cleaned_dfs, _ = stage_results
    assert {df.schema for df in cleaned_dfs} == {
        spark.read.parquet(table_path(data_dir, "documents")).schema
    }
    ids_by_stage = [
        {doc_id for doc_id, _ in rows},
        *({row.doc_id for row in df.collect()} for df in cleaned_dfs),
    ]
    assert [ids_by_stage[stage] - ids_by_stage[stage + 1] for stage in range(4)] == [
        {*toxic_docs, 100},
        {102},
        {103, -4, -3},
        set(),
    ]
    final_rows = cleaned_dfs[-1].collect()
    texts = {row.doc_id: row.text for row in final_rows}
    assert {doc_id: texts[doc_id] for doc_id in clean_docs} == clean_docs
    assert (texts[101], texts[104]) == (
        generate_text(101, 100),
        generate_text(104, 200) + " ",
    )
    assert all(
        row.n_chars == len(row.text or "") and row.removed_lines == "removed_lines"
        for row in final_rows
    )
    assert_conflicting_columns_preserved(final_rows)
    assert len([piece for piece in pieces if piece.start == 0]) == len(final_rows)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [], {})).collect() == []
