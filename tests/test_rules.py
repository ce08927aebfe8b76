"""Tests for data quality rule boundaries and the quality gate."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from farehouse.operators import rules
from farehouse.operators.ingest import conform_types
from farehouse.operators.quality import (
    QualityGateError,
    count_rule_hits,
    quality_gate,
    validation_summary,
)
from farehouse.schemas import RECORD
from farehouse.sources.deliveries import scan_csv
from tests.support import make_df, make_invalid_record, make_record, values, write_csv

MISSING_VALUES_MESSAGE = "; Missing required column values"
INVALID_FARE_MESSAGE = "; Negative or zero fare"
INVALID_DURATION_MESSAGE = "; Invalid duration"
DAYS_OUT_OF_RANGE_MESSAGE = "; Days before departure out of range"
DEPARTURE_AFTER_ARRIVAL_MESSAGE = "; Departure after arrival"
SCHEMA_VIOLATION_MESSAGE = "; Schema constraint violated"

# Each case pairs field overrides for a valid CSV record with the expected validation message.
CASES = [
    ({}, None),
    ({"airline": ""}, MISSING_VALUES_MESSAGE),
    ({"airline": "N/A"}, MISSING_VALUES_MESSAGE),
    ({"airline": " "}, None),
    ({"aircraft_type": ""}, None),
    ({"base_fare_bdt": "0"}, INVALID_FARE_MESSAGE),
    ({"base_fare_bdt": "0.004"}, INVALID_FARE_MESSAGE),
    ({"base_fare_bdt": "0.005"}, None),
    ({"tax_surcharge_bdt": "0"}, None),
    ({"tax_surcharge_bdt": "-0.01"}, INVALID_FARE_MESSAGE),
    ({"total_fare_bdt": "0"}, INVALID_FARE_MESSAGE),
    ({"total_fare_bdt": "9999"}, None),
    ({"base_fare_bdt": "abc"}, MISSING_VALUES_MESSAGE),
    (
        {"base_fare_bdt": "", "tax_surcharge_bdt": "-1"},
        MISSING_VALUES_MESSAGE + INVALID_FARE_MESSAGE,
    ),
    (
        {"base_fare_bdt": "", "total_fare_bdt": "0"},
        MISSING_VALUES_MESSAGE + INVALID_FARE_MESSAGE,
    ),
    ({"duration_hrs": "0"}, INVALID_DURATION_MESSAGE),
    ({"duration_hrs": "40.004"}, None),
    ({"duration_hrs": "40.005"}, INVALID_DURATION_MESSAGE),
    ({"days_before_departure": "0"}, None),
    ({"days_before_departure": "365"}, None),
    ({"days_before_departure": "-1"}, DAYS_OUT_OF_RANGE_MESSAGE),
    ({"days_before_departure": "366"}, DAYS_OUT_OF_RANGE_MESSAGE),
    ({"arrival_date_time": "2025-03-01 08:00:00"}, DEPARTURE_AFTER_ARRIVAL_MESSAGE),
    ({"arrival_date_time": "2025-03-01 07:59:59"}, DEPARTURE_AFTER_ARRIVAL_MESSAGE),
    ({"arrival_date_time": "2025-03-01 08:00:01"}, None),
    ({"departure_date_time": "soon"}, SCHEMA_VIOLATION_MESSAGE),
    ({"source": "ABCDEFGHIJK"}, SCHEMA_VIOLATION_MESSAGE),
    ({"source": "\U0001f6eb" * 10}, None),
    (
        {"base_fare_bdt": "-5", "duration_hrs": "41"},
        INVALID_FARE_MESSAGE + INVALID_DURATION_MESSAGE,
    ),
]


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    path = write_csv(
        tmp_path_factory.mktemp("cases") / "cases.csv",
        [make_record(**changes) for changes, _ in CASES],
    )
    validated_df = rules.apply_rules(conform_types(scan_csv(spark, path).fields()))
    return values(validated_df, "source_row_number", "is_valid", "validation_message")


@pytest.mark.parametrize(
    "case", range(len(CASES)), ids=[str(changes) for changes, _ in CASES]
)
def test_rule_boundaries(verdicts, case):
    _, expected_message = CASES[case]
    assert verdicts[case] == (case + 1, expected_message is None, expected_message)


def test_reapplying_rules_does_not_duplicate_messages(spark):
    validated_df = rules.apply_rules(
        rules.apply_rules(make_df(spark, RECORD, [make_invalid_record()]))
    )
    assert values(validated_df, "validation_message") == [INVALID_FARE_MESSAGE]


def test_supports_configured_and_custom_rules(spark):
    custom_rules = [
        rules.rule_booking_window(max_days=20),
        rules.Rule("Same airport", col("source") == col("destination")),
    ]
    records_df = make_df(
        spark,
        RECORD,
        [
            make_record(),
            make_record(destination="AAA"),
            make_record(days_before_departure=20),
        ],
    )
    assert values(count_rule_hits(records_df, custom_rules)) == [
        (1, DAYS_OUT_OF_RANGE_MESSAGE[2:], 2, 1),
        (2, "Same airport", 1, 0),
    ]


@pytest.mark.parametrize(
    ("invalid", "total", "percent", "passes"),
    [
        (0, 0, "0.00", True),
        (1, 32, "3.13", True),
        (9, 10, "90.00", True),
        (22_501, 25_000, "90.00", True),
        (18_001, 20_000, "90.01", False),
        (9_000_499_999_999, 10**13, "90.00", True),
    ],
)
def test_quality_gate_compares_rounded_percentage(
    spark, invalid, total, percent, passes
):
    counts_df = spark.range(1).selectExpr(
        f"{total}L AS total_rows", f"{invalid}L AS invalid_count"
    )
    summary = validation_summary(counts_df).first()
    assert tuple(summary) == (
        total,
        total - invalid,
        invalid,
        Decimal(percent),
        invalid > 0,
        passes,
    )
    if passes:
        assert quality_gate(summary) is summary
    else:
        with pytest.raises(QualityGateError, match=percent):
            quality_gate(summary)
