import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lotwise.functions import dates, display, numbers, text
from tests.builders import MONDAY, SATURDAY, day


def assert_column_results(spark, column_fn, data_type, cases):
    input_df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"value {data_type}"
    )
    assert [row[0] for row in input_df.select(column_fn("value")).collect()] == [
        expected for _, expected in cases
    ]


def test_format_percent_rounds_scaled_double_half_to_even(spark):
    cases = [
        (0.125, "0.12%"),
        (1.015, "1.01%"),
        (2.675, "2.68%"),
        (-0.004, "0.0%"),
        (100.0, "100.0%"),
        (None, None),
    ]
    assert_column_results(spark, display.format_percent, "double", cases)


def test_rounding_matches_numpy(spark):
    input_df = spark.range(-20_000, 20_001).select((col("id") / 1000).alias("value"))
    result = input_df.select(
        "value", display.round_display("value").alias("rounded")
    ).toArrow()
    assert (
        result["rounded"].to_numpy() == np.round(result["value"].to_numpy(), 2)
    ).all()


def test_format_money_omits_exponent_grouping_and_padding(spark):
    assert_column_results(
        spark,
        display.format_money,
        "double",
        [(12345678.9, "R$ 12345678.9"), (10.0, "R$ 10.0"), (None, None)],
    )
    cases = [
        (0.0005, "R$ 0.0005"),
        (0.1 + 0.2, "R$ 0.3"),
        (1e-11, "R$ 0.0"),
        (20.0, "R$ 20.0"),
    ]
    cases += [(-1e-12, "R$ 0.0"), (-0.0, "R$ 0.0"), (-0.001, "R$ -0.001")]
    assert_column_results(
        spark, lambda value: display.format_money(value, rounded=False), "double", cases
    )


def test_trend_and_colour_use_unrounded_sign(spark):
    assert_column_results(
        spark,
        numbers.classify_return,
        "double",
        [(1e-9, "up"), (-0.004, "down"), (0.0, "flat"), (None, "flat")],
    )
    assert_column_results(
        spark,
        display.return_colour,
        "double",
        [(1e-9, "green"), (-0.004, "red"), (0.0, None), (None, None)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_undefined_arithmetic_returns_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert_column_results(
        spark,
        numbers.finite,
        "double",
        [(math.nan, None), (math.inf, None), (-math.inf, None), (-1.5, -1.5)],
    )
    assert_column_results(
        spark,
        lambda value: numbers.ratio(lit(1e300), value),
        "double",
        [(0.0, None), (1e-300, None), (1e300, 1)],
    )


def test_parse_quantity_accepts_only_plain_decimals(spark):
    invalid_values = [
        "-",
        "NaN",
        "12,00",
        "12 cotas",
        "1e3",
        ".5",
        "5.",
        "+5",
        "5\n",
        "\t5",
        "\u0665",
        "",
        "9" * 400,
        None,
    ]
    assert_column_results(
        spark,
        numbers.parse_quantity,
        "string",
        [(" 12 ", 12.0), ("-0.5", -0.5), *((value, None) for value in invalid_values)],
    )


def test_to_ticker_strips_only_one_trailing_suffix(spark):
    cases = [
        ("ITSA4.SA", "ITSA4"),
        ("^BVSP", "^BVSP"),
        ("A.SA.SA", "A.SA"),
        ("AxSA", "AxSA"),
        ("A.SA\n", "A.SA\n"),
    ]
    assert_column_results(spark, text.to_ticker, "string", cases)


def test_normalization_changes_case_of_ascii_letters_only(spark):
    assert_column_results(
        spark, text.tidy_ticker, "string", [(" aa\u00a0b3 ", "AAB3"), ("ßé", "ßé")]
    )
    assert_column_results(
        spark, text.tidy_address, "string", [(" ÉVA@Example.com ", "Éva@example.com")]
    )


def test_is_deliverable_validates_email_addresses(spark):
    # All addresses are synthetic.
    valid_addresses = [" A.b+c@mail.example.com ", "a" * 242 + "@example.com"]
    invalid_addresses = [
        "a@example",
        "a@example.com\n",
        "é@example.com",
        "a@example.com,b@example.com",
        "a" * 243 + "@example.com",
    ]
    oversized_address = "a@b" + ".c" * 50_000
    cases = [
        (address, address in valid_addresses)
        for address in [*valid_addresses, *invalid_addresses, oversized_address, None]
    ]
    assert_column_results(spark, text.is_deliverable, "string", cases)


def test_weeks_in_window_returns_week_starts():
    assert dates.weeks_in_window(SATURDAY) == dates.weeks_in_window(day(4)) == [MONDAY]
    assert dates.weeks_in_window(day(2)) == [day(-7), MONDAY]


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)))
def test_last_friday_is_within_previous_seven_days(run_date):
    friday = dates.last_friday_before(run_date)
    assert friday.weekday() == 4 and 1 <= (run_date - friday).days <= 7
