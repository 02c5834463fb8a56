"""Test the date, exact arithmetic, text normalization and strict JSON parsing functions."""

import math
from datetime import date, datetime, timezone
from fractions import Fraction as Rational

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, parse_json

from footfall.functions import dates, text
from footfall.functions.exact import Fraction, to_decimal, exact_sum, safe_divide
from footfall.functions.json_values import parse_strict_json, get_typed_field
from tests.samples import make_spark_session, table, values


def evaluate_expression(spark, expression, inputs, data_type="string"):
    return values(
        table(spark, f"x {data_type}", [(value,) for value in inputs]).select(
            expression
        )
    )


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2025, 5, 20), 13, date(2024, 4, 20)),
        (date(2025, 3, 31), 1, date(2025, 2, 28)),
        (date(2024, 8, 31), 6, date(2024, 2, 29)),
        (date(2024, 12, 1), -1, date(2025, 1, 1)),
    ],
)
def test_months_before_clamps_to_month_end(day, months, expected):
    assert dates.months_before(day, months) == expected


@pytest.mark.parametrize("day", [date(2025, 1, 1), date(2025, 3, 31)])
def test_previous_quarter_crosses_year_boundary(day):
    assert dates.previous_quarter(day) == (date(2024, 10, 1), date(2024, 12, 31))


def test_as_of_defaults_to_today_in_utc():
    date_before_call = datetime.now(timezone.utc).date()
    assert (
        date_before_call
        <= dates.resolve_as_of_date(None)
        <= datetime.now(timezone.utc).date()
    )


MALFORMED_DATES = [
    "20250230",
    "20251301",
    "2025052",
    "202505201",
    " 2025052",
    "2025-5-2",
    "",
    None,
]


def test_shard_date_parsers_agree_on_valid_dates(spark):
    expected = {"20240229": date(2024, 2, 29), "09991231": date(999, 12, 31)}
    for parse_expr in (
        dates.parse_shard_date("x"),
        dates.try_parse_shard_date(col("x")),
    ):
        assert evaluate_expression(spark, parse_expr, expected) == list(
            expected.values()
        )
    assert set(
        evaluate_expression(
            spark, dates.try_parse_shard_date(col("x")), MALFORMED_DATES
        )
    ) == {None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_shard_date_raises_on_malformed_input(spark, ansi):
    spark_session = make_spark_session(spark, {"spark.sql.ansi.enabled": ansi})
    for malformed_date in MALFORMED_DATES:
        with pytest.raises(PySparkException):
            evaluate_expression(
                spark_session, dates.parse_shard_date("x"), [malformed_date]
            )


def test_millis_to_utc_timestamp_ignores_session_time_zone(spark):
    spark_session = make_spark_session(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    timestamps = evaluate_expression(
        spark_session,
        dates.millis_to_utc_timestamp(col("x")),
        [1_741_487_400_001],
        "bigint",
    )
    assert timestamps == [datetime(2025, 3, 9, 2, 30, 0, 1000)]


def test_exact_sum_avoids_floating_point_error(spark):
    assert evaluate_expression(
        spark, exact_sum("x").cast("double"), [0.1, 0.2, None], "double"
    ) == [0.3]
    assert evaluate_expression(spark, exact_sum("x"), [None], "double") == [None]


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert evaluate_expression(
        spark, safe_divide(lit(1), "x"), [4, 0, None], "int"
    ) == [0.25, None, None]


def test_fraction_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-1010, 1011, 5)
        for denominator in (3, 8, 200, 1000)
    ]
    fraction = Fraction(to_decimal("top"), to_decimal("bottom"))
    rounded = values(
        table(spark, "top int, bottom int", pairs).select(fraction.rounded())
    )
    assert rounded == [
        math.copysign(
            math.floor(abs(Rational(numerator, denominator)) * 100 + Rational(1, 2)),
            numerator,
        )
        / 100
        for numerator, denominator in pairs
    ]


def test_page_section_returns_first_segment_of_absolute_path(spark):
    expected = {
        "/a/b?c": "a",
        "/a?b/c": "a",
        "/": "",
        "/?x": "",
        "//a": "",
        "x/y": None,
        "": None,
    }
    assert evaluate_expression(spark, text.page_section(col("x")), expected) == list(
        expected.values()
    )


def test_normalize_text_only_trims_spaces_and_lowercases(spark):
    expected = {" ÉTÉ  Mug ": "été  mug", "Pen\t": "pen\t", "  ": None, None: None}
    assert evaluate_expression(spark, text.normalize_text("x"), expected) == list(
        expected.values()
    )


def test_parse_strict_json_requires_single_complete_value(spark):
    valid_json = ["[]", " [1, 2]\n", '{"a": [null]}', "null", '"text"', "-0.5"]
    # Synthetic, deliberately malformed inputs.
    invalid_json = [
        "",
        " ",
        "[1",
        "[1] oops",
        "[1][2]",
        "[1],[2]",
        "1,2]",
        "[1,]",
        "{'a': 1}",
        "NaN",
    ]
    is_parsed = evaluate_expression(
        spark, parse_strict_json(col("x")).isNotNull(), valid_json + invalid_json
    )
    assert is_parsed == [True] * len(valid_json) + [False] * len(invalid_json)


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("string", [None, "7", None, None, None, None]),
        ("bigint", [7, None, None, None, None, None]),
        ("double", [7.0, None, 7.5, None, 2.0**64, None]),
    ],
)
def test_json_fields_are_not_coerced(spark, data_type, expected):
    documents = [f'{{"a": {value}}}' for value in (7, '"7"', 7.5, "true", 2**64, "[7]")]
    assert (
        evaluate_expression(
            spark, get_typed_field(parse_json("x"), "a", data_type), documents
        )
        == expected
    )
