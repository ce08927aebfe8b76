"""Tests for number parsing, timestamp parsing and header normalization. The malformed inputs are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, when

from farehouse.functions import csv_text
from farehouse.operators.ingest import normalize_headers, parse_timestamps
from farehouse.schemas import HOURS, INT, MONEY, RECORD, TEXT, Field, TableSpec
from tests.support import HEADERS, make_df, values

TEXTS_SPEC = TableSpec("texts", (Field("place", INT), Field("text", TEXT)))
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def evaluate_expression(spark, expression, texts):
    df = make_df(
        spark,
        TEXTS_SPEC,
        [{"place": index, "text": text} for index, text in enumerate(texts)],
    )
    results = (
        df.select("place", expression(col("text")).alias("result"))
        .toArrow()
        .sort_by("place")
    )
    return dict(zip(texts, results["result"].to_pylist(), strict=True))


def test_parse_decimal_rounds_fares_directly_from_text(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "  7 ": "7.00",
        ".5": "0.50",
        "+5.": "5.00",
        "1.5E3": "1500.00",
        "5e-3": "0.01",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "9999999999.994": "9999999999.99",
    }
    parsed = evaluate_expression(
        spark, lambda text: csv_text.parse_decimal(text, MONEY), list(expected)
    )
    assert parsed == {text: Decimal(number) for text, number in expected.items()}


def test_parse_decimal_returns_null_on_malformed_input_or_overflow(spark):
    texts = ["9999999999.995", "1e999999999999"]
    texts += [
        "1,000",
        "12 h",
        "\u0661\u0662",
        "1d",
        "\t1",
        "1\r",
        ".",
        "-",
        "Infinity",
        None,
    ]
    assert set(
        evaluate_expression(
            spark, lambda text: csv_text.parse_decimal(text, MONEY), texts
        ).values()
    ) == {None}
    assert evaluate_expression(
        spark, lambda text: csv_text.parse_decimal(text, HOURS), ["10000"]
    ) == {"10000": None}


def test_parse_whole_number_accepts_only_32_bit_integers(spark):
    expected = {
        "10": 10,
        "10.0": 10,
        " -3 ": -3,
        "1.5e1": 15,
        "100e-2": 1,
        "2147483647": 2**31 - 1,
        "0.0e-7": 0,
    }
    expected |= dict.fromkeys(
        ["10.5", "10." + "0" * 45 + "1", "1e-1", "2147483648", "ten"]
    )
    assert (
        evaluate_expression(spark, csv_text.parse_whole_number, list(expected))
        == expected
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0459]{0,11}\.?[0459]{0,6}([eE][+-]?[0-9])? ?", fullmatch=True
        ),
        min_size=40,
        unique=True,
    )
)
def test_number_parsing_matches_exact_decimal_arithmetic(spark, texts):
    def parse_with_python(text):
        if not re.fullmatch(NUMBER_PATTERN, text):
            return {"fare": None, "days": None, "rounded": None}
        number = Decimal(text)
        fare = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=60))
        fits_precision = abs(fare) < 10**10
        is_int32 = number == int(number) and -(2**31) <= number < 2**31
        return {
            "fare": fare if fits_precision else None,
            "days": int(number) if is_int32 else None,
            "rounded": fare != number if fits_precision else None,
        }

    def parse_with_spark(text):
        fare = csv_text.parse_decimal(text, MONEY)
        rounded = when(fare.isNotNull(), csv_text.needs_rounding(text, 2))
        return struct(
            fare.alias("fare"),
            csv_text.parse_whole_number(text).alias("days"),
            rounded.alias("rounded"),
        )

    assert evaluate_expression(spark, parse_with_spark, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_parses_only_valid_timestamps_in_standard_format(strained_spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29 00:00:00",
            "2025-03-01",
            "2025-3-1 8:00:00",
            "2025-03-01 08:00:00.5",
            "0000-01-01 00:00:00",
            "now",
        ]
    )
    assert (
        evaluate_expression(strained_spark, csv_text.parse_wall_clock, list(expected))
        == expected
    )


def test_custom_format_timestamps_are_not_shifted_by_daylight_saving(strained_spark):
    df = make_df(
        strained_spark, TEXTS_SPEC, [{"text": "09/03/2025 02:30"}, {"text": "soon"}]
    )
    parsed_df = parse_timestamps(df, ["text", "absent"], "dd/MM/yyyy HH:mm")
    assert values(parsed_df, "text") == [datetime(2025, 3, 9, 2, 30), None]


def test_null_tokens_match_exactly(spark):
    non_null_texts = [" NA", "na", "NONE", " "]
    expected = dict.fromkeys(csv_text.NULL_TOKENS) | {
        text: text for text in non_null_texts
    }
    assert (
        evaluate_expression(spark, csv_text.null_if_token, list(expected)) == expected
    )


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Tax & Surcharge (BDT)", "tax_surcharge_bdt"),
        (" PROMO -\tCode ", "promo_code"),
        ("_a__b_", "a__b"),
        ("()", ""),
    ],
)
def test_header_normalization_matches_in_python_and_spark(spark, header, name):
    assert csv_text.normalize_name(header) == name
    assert evaluate_expression(spark, csv_text.normalize_header, [header]) == {
        header: name
    }


def test_standard_headers_normalize_to_record_columns(spark):
    raw_df = spark.range(1).select(*(lit(0).alias(header) for header in HEADERS))
    assert normalize_headers(raw_df).columns == RECORD.columns
