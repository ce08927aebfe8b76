"""Tests for versioned Parquet tables."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, upper

from farehouse.schemas import LONG, TEXT, Field, TableSpec
from farehouse.sources.tables import ConcurrentModificationError, Table
from tests.support import make_arrow_table, make_df, values

SPEC = TableSpec("pairs", (Field("key", LONG), Field("value", TEXT)), key=("key",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [place] 100%"), SPEC)


@pytest.fixture
def pairs(spark):
    return lambda mapping: make_df(
        spark, SPEC, [{"key": key, "value": value} for key, value in mapping.items()]
    )


def test_create_initializes_empty_table_and_is_idempotent(table, pairs):
    assert not table.exists()
    table.create()
    assert table.exists()
    assert table.read().schema == SPEC.schema
    assert values(table) == []
    table.append(pairs({1: "007"}).select("value", "key"))
    table.create()
    assert values(table) == [(1, "007")]


def test_replace_load_overwrites_only_matching_load(table, pairs):
    table.replace_load(pairs({1: "a"}), "first")
    table.replace_load(pairs({2: "b"}), "second")
    table.replace_load(pairs({3: "c"}), "first")
    assert values(table) == [(2, "b"), (3, "c")]
    assert values(table.read("second")) == [(2, "b")]


def test_merge_rewrites_only_affected_segments_and_preserves_load_ids(table, pairs):
    table.append(pairs({1: "a", 2: "b"}), "first")
    table.append(pairs({3: "c"}), "second")
    table.append(pairs({4: "d", 5: "e"}), "third")
    unaffected_segments = table.segments("second")

    table.merge(pairs({2: "new", 6: "f"}), "edit", delete_keys=pairs({4: None}))
    table.merge(pairs({1: "newer"}), "edit")

    assert values(table) == [(1, "newer"), (2, "new"), (3, "c"), (5, "e"), (6, "f")]
    assert table.segments("second") == unaffected_segments
    assert table.segments("first") == []
    assert values(table.read("third")) == [(5, "e")]


def test_merge_into_attached_files_rewrites_only_affected_file(
    spark, table, pairs, tmp_path
):
    history_dir = tmp_path / "old [history] 50%"
    history_dir.mkdir()
    for file_index in range(20):
        rows = [
            {"key": key, "value": "old"}
            for key in range(10 * file_index, 10 * file_index + 10)
        ]
        pq.write_table(
            make_arrow_table(SPEC, rows), history_dir / f"part {file_index}.parquet"
        )
    table.attach(str(history_dir))
    previous_version = table.version()

    table.merge(pairs({55: "new"}))

    assert table.version() == previous_version + 1
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(table.location).rglob("*.parquet")
        )
        == 10
    )
    assert values(table) == [(key, "new" if key == 55 else "old") for key in range(200)]
    assert (
        sum(
            pq.read_table(path.removeprefix("file://")).num_rows
            for path in table.paths()
        )
        == 200
    )
    assert [values(df, "key") for df in table.changes_since(previous_version)] == [
        list(range(50, 60))
    ] * 2


def test_delete_keys_rewrites_only_affected_files_within_load(table, pairs):
    table.append(
        pairs(dict.fromkeys(range(30), "a")).repartitionByRange(3, "key"), "first"
    )
    for key in (0, 29):
        previous_version = table.version()
        table.delete_keys(pairs({key: None}))
        assert [df.count() for df in table.changes_since(previous_version)] == [9, 10]
    assert values(table.read("first"), "key") == list(range(1, 29))


def test_delete_where_keeps_rows_when_predicate_is_null(table, pairs):
    table.append(pairs({1: "a", 2: None, 3: "b"}))
    table.delete_where(col("value") == "a")
    version = table.version()
    table.delete_where(col("value") == "a")
    assert values(table) == [(2, None), (3, "b")]
    assert table.version() == version


@pytest.mark.parametrize("change", [Table.append, Table.overwrite, Table.merge])
def test_failed_write_leaves_table_unchanged(table, pairs, change):
    table.append(pairs({1: "a"}))
    failing_df = pairs({1: "x", 2: "y"}).withColumn(
        "value", expr("if(key = 2, raise_error('lost'), value)")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        change(table, failing_df)
    assert values(table) == [(1, "a")]


def test_read_has_snapshot_isolation(table, pairs):
    table.append(pairs({1: "a"}))
    snapshot_df, (old_path,) = table.read(), table.paths()
    table.overwrite(table.read().withColumn("value", upper("value")))
    assert values(snapshot_df) == [(1, "a")]
    assert values(table) == [(1, "A")]
    assert table.unused_folders() == [old_path]


def test_compaction_preserves_rows_and_keeps_latest_load_replayable(table, pairs):
    for key in range(4):
        table.append(pairs({key: "a"}), f"load {key}")
    table.compact()
    table.compact()
    table.replace_load(pairs({3: "replayed"}), "load 3")
    assert [segment.load for segment in table.segments()] == [None, "load 3"]
    assert values(table) == [(0, "a"), (1, "a"), (2, "a"), (3, "replayed")]


def test_attached_files_are_not_modified(table, pairs, tmp_path):
    source_path = tmp_path / "source.parquet"
    pq.write_table(
        make_arrow_table(SPEC, [{"key": 1, "value": "a"}, {"key": 2, "value": "b"}]),
        source_path,
    )
    original_bytes = source_path.read_bytes()
    for _ in range(2):
        table.attach(str(source_path))
    table.merge(pairs({1: "new"}))
    assert values(table) == [(1, "new"), (2, "b")]
    assert source_path.read_bytes() == original_bytes


def test_conflicting_commit_raises_concurrent_modification_error(table, pairs):
    table.append(pairs({1: "a"}))
    original_segments = table.segments()
    table.overwrite(pairs({1: "winner"}))
    with pytest.raises(ConcurrentModificationError):
        table.commit(add=[table.write(pairs({1: "loser"}))], remove=original_segments)
    assert values(table) == [(1, "winner")]


def test_changes_from_another_table_instance_are_visible(spark, table, pairs):
    table.append(pairs({1: "a"}))
    other_table = Table(spark, str(Path(table.location).parent), SPEC)
    other_table.append(pairs({2: "b"}))
    other_table.delete_keys(pairs({1: None}))
    assert values(table) == [(2, "b")]


def test_append_rejects_missing_column(table, pairs):
    with pytest.raises(ValueError, match="value"):
        table.append(pairs({1: "a"}).drop("value"))


def test_copied_directory_is_independent_table(spark, table, pairs, tmp_path):
    table.append(pairs({1: "a", 2: "b"}))
    shutil.copytree(table.location, tmp_path / "copy" / SPEC.name)
    copied_table = Table(spark, str(tmp_path / "copy"), SPEC)
    copied_table.delete_where(col("key") == 1)
    assert values(copied_table) == [(2, "b")]
    assert values(table) == [(1, "a"), (2, "b")]


def test_read_rejects_schema_mismatch(spark, table):
    table.create()
    mismatched_table = Table(
        spark,
        str(Path(table.location).parent),
        TableSpec(SPEC.name, (Field("key", TEXT),)),
    )
    with pytest.raises(ValueError, match="other columns"):
        mismatched_table.read()
