"""Tables derived from the quote feed that stay correct with out-of-order, duplicate and corrected messages."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode

from lotwise.functions.dates import WEEKDAYS, is_weekday
from lotwise.functions.text import to_symbol
from lotwise.operators.bars import map_symbols_to_tickers, weekly_bars
from lotwise.operators.holdings import long_holdings, merge_lots
from lotwise.operators.market import TICKER_WEEK, Market
from lotwise.operators.prices import has_valid_measure
from lotwise.operators.quote_feed import (
    QUOTE_KEY,
    upsert_quotes,
    get_latest_closes,
    get_affected_bar_keys,
    get_latest_messages,
)
from lotwise.operators.valuation import (
    REPORT_KEY,
    position_value,
    aggregate_returns,
    build_weekly_market,
)
from lotwise.sources.tables import POSITIONS, QUOTE_FEED
from lotwise.streaming.base import UpsertJob, look_up
from lotwise.streaming.holdings import BucketedHoldings
from lotwise.workspace import materialize


class QuoteJob(UpsertJob):
    """A job whose output is derived from the latest message for each weekday quote."""

    STREAMED = (QUOTE_FEED,)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.winners = self._state(
            "winners", QUOTE_FEED.schema(), "trade_date", "symbol"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            get_latest_messages(
                batch_df.filter(is_weekday("trade_date")).select(
                    self.winners.schema.names
                )
            )
        )
        if self.winners.exists():
            existing_quotes = look_up(self.winners, updates.select(QUOTE_KEY))
            updates = materialize(
                get_latest_messages(updates.unionByName(existing_quotes))
            )
        self.update(updates)
        self.winners.upsert(updates)

    @abstractmethod
    def update(self, updates: DataFrame) -> None:
        """Upsert the affected output rows, given the latest message for each quote key in the batch."""

    def _known(self, updates: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Return `updates` merged over the stored quotes that match `lookup_keys`."""
        if not self.winners.exists():
            return updates
        return upsert_quotes(look_up(self.winners, materialize(lookup_keys)), updates)


class WeeklyBars(QuoteJob):
    """Maintain weekly bars, including the open week. A bar is deleted if a correction makes it incomplete."""

    NAME = "current_bars"
    KEY = ("week_start", "symbol")
    COLUMNS = "symbol STRING, week_start DATE, open DOUBLE, close DOUBLE, dividends DOUBLE, return_pct DOUBLE, days INT"

    def update(self, updates: DataFrame) -> None:
        affected_keys = get_affected_bar_keys(updates)
        self.table.upsert(
            weekly_bars(self._known(updates, _quote_keys_for_bars(affected_keys))),
            replacing=affected_keys,
        )


class LatestPrices(QuoteJob):
    """Maintain each symbol's latest valid close and its change from the previous close."""

    NAME = "latest_prices"
    KEY = ("symbol",)
    COLUMNS = (
        "symbol STRING, trade_date DATE, close DOUBLE, message_id BIGINT, previous_close DOUBLE, change_pct DOUBLE, "
        "previous_date DATE"
    )

    def result(self) -> DataFrame:
        return self.table.read().drop("previous_date")

    def update(self, updates: DataFrame) -> None:
        """Merge updates with each symbol's two stored closes, reading its history only if either is invalidated."""
        close_cols = [*QUOTE_KEY, "close", "message_id"]
        incoming_closes = updates.select(close_cols)
        existing_closes = (
            look_up(self.table, updates.select("symbol"))
            .selectExpr(
                "symbol",
                "stack(2, trade_date, close, message_id, previous_date, previous_close, NULL)",
            )
            .toDF(*close_cols)
        )
        closes = existing_closes.join(incoming_closes, QUOTE_KEY, "left_anti").union(
            incoming_closes
        )

        invalidated = existing_closes.join(
            incoming_closes.filter(~has_valid_measure("close").eqNullSafe(True)),
            QUOTE_KEY,
            "left_semi",
        )
        if not invalidated.isEmpty():
            history = self._known(updates, invalidated.select("symbol")).join(
                invalidated, "symbol", "left_semi"
            )
            closes = closes.join(invalidated, "symbol", "left_anti").union(
                history.select(close_cols)
            )
        self.table.upsert(get_latest_closes(closes), replacing=invalidated)


class PortfolioReturns(QuoteJob):
    """Maintain each portfolio's week-to-date value and return, revaluing only those affected by an updated bar."""

    NAME = "current_returns"
    FIXED = (POSITIONS,)
    KEY = ("week_start", "portfolio_id")
    COLUMNS = "portfolio_id BIGINT, week_start DATE, lots BIGINT, total_value DOUBLE, return_pct DOUBLE"

    def __init__(self, spark: SparkSession, output_dir: str, positions: DataFrame):
        super().__init__(spark, output_dir)
        self.holdings = BucketedHoldings(
            self.folder, positions, merge_lots, "portfolio_id", "ticker"
        )

    def update(self, updates: DataFrame) -> None:
        affected_bars = Market(map_symbols_to_tickers(get_affected_bar_keys(updates)))
        affected_reports = Market(
            self.holdings.join(affected_bars).select(REPORT_KEY).distinct(),
            "portfolio_id",
        )
        if not affected_reports.row_count:
            return
        holdings = self.holdings.join(affected_reports)
        required_bar_keys = holdings.select(
            to_symbol("ticker").alias("symbol"), "week_start"
        ).distinct()
        market = build_weekly_market(
            weekly_bars(self._known(updates, _quote_keys_for_bars(required_bar_keys)))
        )
        returns = aggregate_returns(
            position_value(market.join(holdings, TICKER_WEEK)), REPORT_KEY
        )
        self.table.upsert(returns, replacing=affected_reports.rows)


class DividendNotices(QuoteJob):
    """Maintain one notice per holder and dividend. Corrections replace or delete all notices for a ticker and date."""

    NAME = "dividend_notices"
    FIXED = (POSITIONS,)
    KEY = ("trade_date", "ticker")
    COLUMNS = "portfolio_id BIGINT, ticker STRING, trade_date DATE, quantity DOUBLE, dividends DOUBLE, cash DOUBLE"

    def __init__(self, spark: SparkSession, output_dir: str, positions: DataFrame):
        super().__init__(spark, output_dir)
        self.holdings = BucketedHoldings(
            self.folder, positions, long_holdings, "ticker"
        )

    def update(self, updates: DataFrame) -> None:
        dividends = Market(
            map_symbols_to_tickers(
                updates.filter(has_valid_measure("dividends"))
            ).select(*self.KEY, "dividends")
        )
        cash = col("quantity") * col("dividends")
        notices = self.holdings.join(dividends).withColumn("cash", cash)
        self.table.upsert(notices, replacing=map_symbols_to_tickers(updates))


def _quote_keys_for_bars(bar_keys: DataFrame) -> DataFrame:
    """Expand each bar key into one quote key per weekday."""
    trade_dates = array(*(date_add("week_start", offset) for offset in range(WEEKDAYS)))
    return bar_keys.select("symbol", explode(trade_dates).alias("trade_date"))
