"""Parse header names, nulls, numbers and timestamps from CSV text. Unparseable values become null."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

from farehouse.functions.dates import wall_clock_from_micros
from farehouse.schemas import INT, MONEY, TIMESTAMP_NTZ

# Field values treated as null. These are the default missing-value markers in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters that separate words in a header name.
HEADER_SEPARATORS = r"[\s&()-]+"

BYTE_ORDER_MARK = "\ufeff"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Common timestamp formats in exports: a space or T separator, with or without seconds.
COMMON_TIME_FORMATS = (
    TIME_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd'T'HH:mm",
)

TimeFormat = str | Sequence[str] | None

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MANTISSA_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d++ *+\z"
_SMALL_INTEGER_PATTERN = r"^\d{1,9}\z"


def normalize_name(header: str) -> str:
    """A header as a column name: ``Tax & Surcharge (BDT)`` gives ``tax_surcharge_bdt``."""
    return re.sub(HEADER_SEPARATORS, "_", header.lower()).strip("_")


def normalize_header(header: Column) -> Column:
    """Normalize a column of headers the same way as ``normalize_name``."""
    return btrim(
        regexp_replace(lower(header), f"(?U){HEADER_SEPARATORS}", "_"), lit("_")
    )


def parse_header_fields(line: Column) -> Column:
    """Split a header line into unquoted fields. ``from_csv`` would need the field count in advance."""

    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), inner).otherwise(field)

    return transform(
        _extract_raw_fields(regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")), unquote
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return size(_extract_raw_fields(line))


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)


def null_if_token(text: Column) -> Column:
    """Return ``text``, or null if it exactly matches one of ``NULL_TOKENS``."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse text directly to a decimal, rounding half away from zero. Return null on overflow.

    A plain cast would accept non-ASCII digits, and would run out of memory on ``1e-999999999``.
    """

    def parse_scientific(number: Column) -> Column:
        magnitude = when(
            number.rlike(_SCIENTIFIC_NUMBER_PATTERN), F.abs(number.try_cast("double"))
        )
        is_negligible = magnitude < 10.0 ** -(dtype.scale + 1)
        is_representable = magnitude < 10.0**dtype.precision
        return when(is_negligible, lit(0).cast(dtype)).when(
            is_representable, number.try_cast(dtype)
        )

    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(dtype)).otherwise(
        _evaluate_without_inlining(parse_scientific, text)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer. ``10.0`` and ``1e1`` become 10, while ``10.5`` becomes null."""

    def parse_any_notation(number: Column) -> Column:
        return when(
            _count_decimal_places(number) <= 0,
            parse_decimal(number, MONEY).try_cast(INT),
        )

    return when(text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast(INT)).otherwise(
        _evaluate_without_inlining(parse_any_notation, text)
    )


def needs_rounding(number_text: Column, scale: int) -> Column:
    """Check whether a number has more than ``scale`` decimal places, ignoring trailing zeros (``7.500`` has one)."""
    may_exceed_scale = number_text.rlike(rf"[eE]|\.\d{{{scale + 1}}}")
    return may_exceed_scale & _evaluate_without_inlining(
        lambda number: _count_decimal_places(number) > scale, number_text
    )


def _count_decimal_places(number_text: Column) -> Column:
    digits = translate(regexp_extract(number_text, r"[\d.]+", 0), ".", "")
    significant = regexp_extract(digits, "^.*[1-9]", 0)
    fraction_length = length(regexp_extract(number_text, r"\.(\d*)", 1))
    exponent = coalesce(
        regexp_extract(number_text, r"[eE]([+-]?\d+)", 1).try_cast("double"), lit(0)
    )
    places = fraction_length - (length(digits) - length(significant)) - exponent
    return when(significant == "", 0).otherwise(places)


def _evaluate_without_inlining(
    slow_path: Callable[[Column], Column], value: Column
) -> Column:
    """Evaluate ``slow_path(value)`` as a lambda so that it isn't inlined in the stage's generated code.

    Inlining these rarely used branches for every column makes that code too large for the JVM to compile.
    """
    return get(transform(array(value), slow_path), 0)


def parse_wall_clock(text: Column, time_format: TimeFormat = None) -> Column:
    """Parse a wall-clock time with the first matching ``time_format``, or strictly as ``TIME_FORMAT`` by default."""
    if not time_format:
        return when(text.rlike(_TIME_PATTERN), text.try_cast(TIMESTAMP_NTZ))
    patterns = [time_format] if isinstance(time_format, str) else time_format
    return wall_clock_from_micros(
        unix_micros(coalesce(*(_parse_instant(text, pattern) for pattern in patterns)))
    )


def _parse_instant(text: Column, pattern: str) -> Column:
    # Parse at a fixed offset so that daylight saving in the session time zone can't shift the time.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    if pattern not in COMMON_TIME_FORMATS:
        return instant
    # Each failed parse throws a costly JVM exception, so skip values whose separators don't match.
    format_regex = re.sub("[yMdHms]+", "[+-]?[0-9]++", pattern).replace("'", "")
    return when(text.rlike(rf"(?i)^{format_regex}\z"), instant)
