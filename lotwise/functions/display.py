"""Formatting of numbers, dates and text for investor reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)

from lotwise.functions.numbers import ColumnOrName, as_column

CURRENCY_PREFIX = "R$ "
PERIOD_SEPARATOR = " a "
UNROUNDED_DECIMALS = 10

# Escape the ampersand first to avoid double-escaping the other entities.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def round_display(value: ColumnOrName) -> Column:
    """Round to two decimal places by scaling the double and rounding half to even. Never returns negative zero.

    Spark's `round` and `bround` use the decimal representation of a double and can give different results.
    """
    return rint(as_column(value) * 100) / 100 + 0.0


def format_decimal(value: ColumnOrName, decimals: int) -> Column:
    """Format a number in fixed-point notation without thousands separators.

    Trailing zeros are stripped, keeping at least one decimal place. Zero is unsigned.
    """
    value = as_column(value)
    padded = format_string(f"%.{decimals}f", value)
    return when(
        value.isNotNull(), regexp_replace(padded, r"\A-(?=[0.]+\z)|(?<=[0-9])0+\z", "")
    )


def format_percent(value: ColumnOrName) -> Column:
    """Format a value as a rounded percentage, such as `5.0%` or `2.27%`."""
    return concat(format_decimal(round_display(value), 2), lit("%"))


def format_money(value: ColumnOrName, rounded: bool = True) -> Column:
    """Format an amount in reais. Use `rounded=False` for per-unit dividends, which are often below a cent."""
    amount = (
        format_decimal(round_display(value), 2)
        if rounded
        else format_decimal(value, UNROUNDED_DECIMALS)
    )
    return concat(lit(CURRENCY_PREFIX), amount)


def format_period(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Two ISO dates as a period, such as `2024-06-24 a 2024-06-28`."""
    return concat(
        as_column(start).cast("string"),
        lit(PERIOD_SEPARATOR),
        as_column(end).cast("string"),
    )


def return_colour(value: ColumnOrName) -> Column:
    """Return `green` for a gain and `red` for a loss, however small, and null otherwise."""
    value = as_column(value)
    return when(value > 0, "green").when(value < 0, "red")


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use inside an HTML element."""
    for character, entity in HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text
