"""Compute cost basis and gains with the average cost method, using trades inferred from dated exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
)

from lotwise.functions.numbers import TOLERANCE, finite, ratio
from lotwise.operators.exports import get_amounts_by_export
from lotwise.operators.market import Market
from lotwise.operators.prices import get_first_and_last_prices, get_prices_as_of

HOLDING_KEY = ["portfolio_id", "ticker"]


def compute_average_cost_gains(lots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute `quantity`, `average_cost`, `realised_gain` and `unrealised_gain` per portfolio and ticker ever bought.

    A change between exports is treated as a trade at the close as of the later export, falling back to the ticker's
    first close. Short positions count as 0, tickers with no prices are excluded, and dividends are ignored.
    Each holding's ledger is collected and reduced in a single row, and has at most one entry per date.
    """
    first_last_prices = Market(get_first_and_last_prices(quotes))
    as_of_prices = Market(
        get_prices_as_of(quotes, lots.select("export_date")).drop("is_stale")
    )
    priced_amounts = as_of_prices.join(
        first_last_prices.join(_get_amounts_by_day(lots)), ["ticker", "day"], "left"
    )
    ledger_entries = sort_array(
        collect_list(
            struct("day", "amount", coalesce("price", "first_price").alias("price"))
        )
    )
    cost_basis = (
        priced_amounts.groupBy(*HOLDING_KEY, "last_price")
        .agg(
            aggregate(
                ledger_entries, _cost_basis_struct(*[lit(0.0)] * 4), _apply_trade
            ).alias("book")
        )
        .select(*HOLDING_KEY, "last_price", "book.*")
    )
    return cost_basis.select(
        *HOLDING_KEY,
        col("amount").alias("quantity"),
        ratio("cost", "amount").alias("average_cost"),
        _zero_if_negligible(col("realised")).alias("realised_gain"),
        _zero_if_negligible(col("amount") * col("last_price") - col("cost")).alias(
            "unrealised_gain"
        ),
    )


def _get_amounts_by_day(lots: DataFrame) -> DataFrame:
    """Return each long position's `amount` per export `day`, with 0 at the next export if it is no longer held."""
    current_and_next = stack(lit(2), "export_date", "quantity", "next_date", lit(0.0))
    return (
        get_amounts_by_export(lots)
        .filter(col("quantity") > 0)
        .select(*HOLDING_KEY, current_and_next.alias("day", "amount"))
        .filter(col("day").isNotNull())
        .groupBy(*HOLDING_KEY, "day")
        .agg(F.max("amount").alias("amount"))
    )


def _cost_basis_struct(
    amount: Column, cost: Column, realised_gain: Column, total_purchases: Column
) -> Column:
    return struct(
        amount.alias("amount"),
        cost.alias("cost"),
        realised_gain.alias("realised"),
        total_purchases.alias("bought"),
    )


def _apply_trade(book: Column, entry: Column) -> Column:
    """Update the cost basis: a purchase adds its value; a sale reduces it pro rata and realises the gain or loss."""
    trade_value = (entry.amount - book.amount) * entry.price
    remaining_cost = book.cost * try_divide(entry.amount, book.amount)
    after_sale = _cost_basis_struct(
        entry.amount,
        remaining_cost,
        book.realised - trade_value - (book.cost - remaining_cost),
        book.bought,
    )
    after_purchase = _cost_basis_struct(
        entry.amount, book.cost + trade_value, book.realised, book.bought + trade_value
    )
    return when(entry.amount < book.amount, after_sale).otherwise(after_purchase)


def _zero_if_negligible(gain: Column) -> Column:
    return when(F.abs(gain) < TOLERANCE * col("bought"), 0.0).otherwise(finite(gain))
