"""Safe arithmetic that returns null for NaN, infinity and division by zero, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

ColumnOrName = Column | str

# Floating-point sums depend on the order of addition, so results within this tolerance are treated as equal.
TOLERANCE = 1e-9

PLAIN_NUMBER = r"\A *-?[0-9]+([.][0-9]+)? *\z"
ANY_NUMBER = r"\A\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide `numerator` by `denominator`, returning null if the result is undefined or non-finite."""
    return finite(try_divide(numerator, denominator))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`."""
    return finite(try_divide(part, total) * 100)


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change from `old` to `new`."""
    return percent_of(as_column(new) - as_column(old), old)


def classify_return(value: ColumnOrName) -> Column:
    """Classify an unrounded return as `up`, `down` or `flat` by its sign. Null is classified as `flat`."""
    value = as_column(value)
    return when(value > 0, "up").when(value < 0, "down").otherwise("flat")


def parse_number(text: ColumnOrName, pattern: str = ANY_NUMBER) -> Column:
    """Parse `text` as a double, returning null if it does not match `pattern` or is not finite."""
    text = as_column(text)
    return when(text.rlike(pattern), finite(text.try_cast("double")))


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a quantity string, returning null for ambiguous input such as `12,00` or `12 cotas`."""
    return parse_number(text, PLAIN_NUMBER)
