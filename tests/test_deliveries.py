"""Tests for reading and writing CSV files. Malformed lines are synthetic test data."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from farehouse.operators.ingest import assign_ids, conform_types
from farehouse.schemas import RECORD
from farehouse.sources import deliveries
from farehouse.sources.csv_export import read_monthly_csv, write_monthly_csv
from farehouse.sources.datasets import TABLES
from farehouse.sources.deliveries import scan_csv, write_deliveries
from farehouse.sources.multiline import detect_cr_line_endings
from tests.support import HEADERS, to_csv_lines, make_df, make_record, values, write_csv


def make_numbered_records(prefix, count):
    return [make_record(airline=f"{prefix} {number}") for number in range(1, count + 1)]


@pytest.mark.parametrize(
    "index_limit",
    [deliveries.INDEX_BROADCAST_LIMIT_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_row_numbers_and_ids_are_sequential_across_splits_and_files(
    strained_spark, inbox, monkeypatch, index_limit
):
    monkeypatch.setattr(deliveries, "INDEX_BROADCAST_LIMIT_BYTES", index_limit)
    write_csv(inbox / "b.csv", make_numbered_records("b", 700))
    blank_lines = [" " * 100] * 400
    (inbox / "a.csv").write_text(
        "\n\n".join([*blank_lines, *to_csv_lines(make_numbered_records("a", 500))])
    )

    scan = scan_csv(strained_spark, str(inbox))
    records_df = assign_ids(scan.fields(), scan.files, first_id=11)

    expected_order = [
        (name, number)
        for name, count in (("a", 500), ("b", 700))
        for number in range(1, count + 1)
    ]
    assert values(records_df, "id", "file_name", "source_row_number", "airline") == [
        (row_id, f"{name}.csv", number, f"{name} {number}")
        for row_id, (name, number) in enumerate(expected_order, start=11)
    ]
    assert scan.record_count == 1200


def test_columns_are_mapped_by_header_per_file(spark, inbox):
    write_csv(inbox / "usual.csv", [make_record()])
    write_csv(inbox / "reversed.csv", [make_record()], RECORD.columns[::-1])
    write_csv(inbox / "wider.csv", [make_record(Promo="x")], ["Promo", *RECORD.columns])
    typed_df = conform_types(scan_csv(spark, str(inbox)).fields())
    assert values(typed_df, *RECORD.columns) == [tuple(make_record().values())] * 3


def test_handles_crlf_bom_and_gzip(spark, inbox):
    text = "\ufeff" + "\r\n".join(to_csv_lines([make_record()])) + "\r\n\r\n"
    (inbox / "odd name+1%.csv").write_bytes(text.encode())
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    actual = values(
        conform_types(scan_csv(spark, str(inbox)).fields()),
        "file_name",
        *RECORD.columns,
    )
    assert actual == [
        (name, *make_record().values()) for name in ("odd name+1%.csv", "packed.csv.gz")
    ]


def test_missing_fields_are_null_and_extra_fields_are_flagged(spark, inbox):
    (inbox / "a.csv").write_text('Airline,Source\nonly\nx,"a,b"\nx,y,\nx,y,z,z\n')
    actual = values(
        scan_csv(spark, str(inbox)).fields(),
        "source_row_number",
        "source",
        "has_surplus_fields",
    )
    assert actual == [
        (1, None, False),
        (2, "a,b", False),
        (3, "y", True),
        (4, "y", True),
    ]


def test_reads_hidden_files_and_skips_only_known_markers(spark, inbox):
    for directory in ("_held", "_temporary"):
        (inbox / directory).mkdir()
    for name in (
        "a.csv",
        "_late [1].csv",
        ".dot.csv",
        "_held/b.csv",
        "_SUCCESS",
        "_temporary/half.csv",
    ):
        write_csv(inbox / name, [make_record()])
    (inbox / "_packed.csv.gz").write_bytes(
        gzip.compress((inbox / "a.csv").read_bytes())
    )
    expected_names = [".dot.csv", "_late [1].csv", "_packed.csv.gz", "a.csv", "b.csv"]
    assert values(scan_csv(spark, str(inbox)).fields(), "file_name", "source") == [
        (name, "AAA") for name in expected_names
    ]
    assert values(scan_csv(spark, str(inbox / ".dot.csv")).fields(), "file_name") == [
        ".dot.csv"
    ]
    assert values(scan_csv(spark, str(inbox / "_held")).fields(), "file_name") == [
        "b.csv"
    ]


def test_preserves_quoted_newlines_across_line_endings_and_splits(
    strained_spark, inbox
):
    source_names = [
        f'{number} ""{newline}, {newline}{newline}'
        for number in range(700)
        for newline in ("\n", "\r\n", "\r")
    ]
    line_endings = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
    for file_name, line_ending in line_endings.items():
        lines = [
            "",
            "Source Name,Class",
            *(f'"{text}",Economy{line_ending} ' for text in source_names),
        ]
        (inbox / file_name).write_bytes(line_ending.join(lines).encode())
    fields_df = scan_csv(strained_spark, str(inbox), multiline=True).fields()
    assert values(
        fields_df, "file_name", "source_row_number", "source_name", "class"
    ) == [
        (file_name, number, text.replace('""', '"'), "Economy")
        for file_name in sorted(line_endings)
        for number, text in enumerate(source_names, start=1)
    ]


def test_stray_quote_raises_instead_of_dropping_records(spark, inbox):
    (inbox / "inches.csv").write_text(
        'Airline,Source\na,b\n5" Air,b\nlost,b\n7" Air,b\n'
    )
    with pytest.raises(
        SparkRuntimeException, match="inches.csv has a stray quote in record 2"
    ):
        scan_csv(spark, str(inbox), multiline=True)


def test_line_ending_detection_does_not_sort(spark, capsys):
    fields_df = spark.createDataFrame(
        [("a.csv", 0, "x\ry")], "path string, split_start long, text string"
    )
    detect_cr_line_endings(fields_df).explain()
    assert "Sort" not in capsys.readouterr().out


def test_records_and_stray_quotes_are_numbered_across_splits(strained_spark, inbox):
    source_names = [
        f"{number}\n\n,x" * (9000 if number == 700 else 9) for number in range(1, 1001)
    ]
    text = "\n".join(["Source Name", *(f'"{name}"' for name in source_names), ""])
    (inbox / "a.csv").write_text(text)
    fields_df = scan_csv(strained_spark, str(inbox), multiline=True).fields()
    assert values(fields_df, "source_row_number", "source_name") == list(
        enumerate(source_names, start=1)
    )

    (inbox / "b.csv").write_text(text + '5" Air\n' + "lost\n" * 9000)
    with pytest.raises(
        SparkRuntimeException, match="b.csv has a stray quote in record 1001"
    ):
        scan_csv(strained_spark, str(inbox), multiline=True)


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_csv(spark, str(tmp_path / "nothing"))


def test_duplicate_file_names_fall_back_to_full_paths(spark, inbox):
    (inbox / "later").mkdir()
    first_path = write_csv(inbox / "a.csv", [make_record()])
    second_path = write_csv(
        inbox / "later" / "a.csv", [make_record()], RECORD.columns[::-1]
    )
    actual = values(
        scan_csv(spark, str(inbox)).fields(), "file_name", "source_row_number", "source"
    )
    assert actual == [
        (f"file:{first_path}", 1, "AAA"),
        (f"file:{second_path}", 1, "AAA"),
    ]


def test_split_change_after_indexing_raises_instead_of_dropping_rows(spark, inbox):
    session = spark.newSession()
    scan = scan_csv(
        session, write_csv(inbox / "a.csv", make_numbered_records("a", 300))
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        assign_ids(scan.fields(), scan.files).collect()


def test_large_file_is_written_as_part_files_and_read_back_in_order(
    strained_spark, tmp_path
):
    airlines = [f"\ufeff{number}" for number in range(1, 301)]
    lines = [
        {"file_name": "big one.csv", "line_no": number, "line_text": text}
        for number, text in enumerate(["Airline", *airlines], start=1)
    ]
    write_deliveries(
        make_df(strained_spark, TABLES["fare_csv_lines"], lines[::-1]),
        str(tmp_path / "out"),
    )

    assert len(list((tmp_path / "out").glob("*/part-*"))) > 1
    records_df = scan_csv(strained_spark, str(tmp_path / "out")).fields()
    actual = values(records_df, "file_name", "source_row_number", "airline")
    assert actual == [
        ("big one.csv", number, airline)
        for number, airline in enumerate(airlines, start=1)
    ]


def test_monthly_export_round_trip_preserves_values(strained_spark, tmp_path):
    names = [" padded ", " ", 'a "b", c', '"', "back\\", '\\"', "#first"]
    names += ["e\u0301\U0001f6eb", "a\rb", "x" * 50_000, None]
    records = [make_record(airline=name, source_name=name) for name in names]
    records += [
        make_record(departure_date_time=datetime(2025, 3, 9, 2, 30)),
        dict.fromkeys(RECORD.columns),
    ]
    records_df = make_df(strained_spark, RECORD, records)
    output_dir = tmp_path / "months"

    write_monthly_csv(records_df, str(output_dir))

    assert values(
        read_monthly_csv(strained_spark, str(output_dir)), *RECORD.columns
    ) == values(records_df)
    files = list(output_dir.glob("*/*.csv"))
    assert {path.parent.name for path in files} == {
        "departure_month=2025-03",
        "departure_month=unknown",
    }
    assert {path.read_text("utf-8").split("\n")[0] for path in files} == {
        ",".join(HEADERS)
    }
