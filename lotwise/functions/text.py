"""String helpers for tickers, quote symbols and email addresses."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from lotwise.functions.numbers import ColumnOrName, as_column

# The quote provider's suffix for the Brazilian exchange, and its symbols for the two benchmark indices.
MARKET_SUFFIX = ".SA"
LOCAL_INDEX = "^BVSP"
FOREIGN_INDEX = "^DJI"

# Index symbols keyed by the alias used in output column names.
INDICES = {"bvsp": LOCAL_INDEX, "dji": FOREIGN_INDEX}

ADDRESS_PATTERN = r"\A[A-Za-z0-9._+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+\z"
MAX_ADDRESS_LENGTH = 254


def to_symbol(ticker: ColumnOrName, suffix: str = MARKET_SUFFIX) -> Column:
    """Convert a ticker to the provider's symbol. The suffix is appended even if already present."""
    return concat(ticker, lit(suffix))


def to_ticker(symbol: ColumnOrName, suffix: str = MARKET_SUFFIX) -> Column:
    """Strip one trailing suffix from the symbol. Symbols without it, such as indices, are unchanged."""
    return regexp_replace(symbol, re.escape(suffix) + r"\z", "")


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def tidy_ticker(ticker: ColumnOrName) -> Column:
    """Normalize a ticker by uppercasing ASCII letters and removing regular and non-breaking spaces."""
    return translate(
        ticker, string.ascii_lowercase + " \N{NO-BREAK SPACE}", string.ascii_uppercase
    )


def tidy_address(address: ColumnOrName) -> Column:
    """Normalize an email address for comparison by trimming it and lowercasing ASCII letters."""
    return translate(trim(address), string.ascii_uppercase, string.ascii_lowercase)


def is_deliverable(address: ColumnOrName) -> Column:
    """Return whether the trimmed value is a single plain ASCII email address within the length limit."""
    trimmed = trim(address)
    return when(
        length(trimmed) <= MAX_ADDRESS_LENGTH, trimmed.rlike(ADDRESS_PATTERN)
    ).otherwise(False)
