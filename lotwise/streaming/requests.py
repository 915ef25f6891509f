"""Tables derived from the stream of report requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, lit, when

from lotwise.functions.dates import WINDOW_DAYS
from lotwise.functions.text import to_symbol
from lotwise.operators.holdings import distinct_tickers, merge_lots
from lotwise.operators.market import Market
from lotwise.operators.outdated_runs import WINDOW_KEY, outdated_runs, safe_periods
from lotwise.operators.rendering import CONTENT_TYPE, SUBJECT
from lotwise.operators.requests import (
    REQUEST_KEY,
    deduplicate_requests,
    render_requested_reports,
    run_queue,
    add_run_date,
)
from lotwise.sources.tables import (
    DAILY_QUOTES,
    POSITIONS,
    QUOTE_FEED,
    RECIPIENTS,
    REPORT_RUNS,
)
from lotwise.streaming.base import UpsertJob, look_up, near, filter_new_rows
from lotwise.streaming.holdings import BucketedHoldings
from lotwise.workspace import materialize

RUN_COLUMNS = f"{REPORT_RUNS.schema()}, run_date DATE"
RUN_KEY = ("run_date", "portfolio_id", "run_id")
UNSERVED_COLUMNS = "portfolio_id BIGINT, run_date DATE, run_id BIGINT, reason STRING"
ARRIVAL_COLUMNS = (
    "message_id BIGINT, received_at TIMESTAMP_NTZ, symbol STRING, trade_date DATE"
)
SAFE_PERIOD_COLUMNS = (
    "ticker STRING, run_date DATE, safe_from BIGINT, safe_until BIGINT"
)


class RunQueue(UpsertJob):
    """Deduplicate requests into one job per portfolio and run date, with its sender and recipient."""

    NAME = "run_queue"
    STREAMED = (REPORT_RUNS,)
    FIXED = (RECIPIENTS,)
    KEY = ("run_date", "portfolio_id")
    COLUMNS = (
        "portfolio_id BIGINT, run_date DATE, run_id BIGINT, requests BIGINT, period_start DATE, period_end DATE, "
        "sender STRING, recipient STRING, status STRING"
    )

    def __init__(self, spark: SparkSession, output_dir: str, recipients: DataFrame):
        super().__init__(spark, output_dir)
        self.recipients = recipients
        self.runs = self._state("runs", RUN_COLUMNS, *RUN_KEY)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(add_run_date(batch_df.distinct()))
        combined_runs = look_up(self.runs, incoming.select(REQUEST_KEY)).unionByName(
            incoming
        )
        self.table.upsert(run_queue(combined_runs, self.recipients))
        self.runs.upsert(incoming)


class RequestedReports(UpsertJob):
    """Write report emails to a dedicated outbox for each portfolio's first request of the day.

    A late-arriving request with an earlier timestamp replaces the messages for its portfolio and run date; other
    duplicates are skipped. Accepted requests that produce no message go to `unserved` with a reason. No email is sent.
    """

    NAME = "requested_outbox"
    STREAMED = (REPORT_RUNS,)
    FIXED = (RECIPIENTS, POSITIONS, DAILY_QUOTES)
    KEY = ("run_date", "portfolio_id")
    COLUMNS = (
        "portfolio_id BIGINT, run_date DATE, week_start DATE, run_id BIGINT, sender STRING, recipient STRING, "
        "subject STRING, content_type STRING, heading STRING, return_pct DOUBLE, table_rows BIGINT, html STRING"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        recipients: DataFrame,
        positions: DataFrame,
        quotes: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.recipients, self.quotes = recipients, quotes
        self.holdings = BucketedHoldings(
            self.folder,
            positions,
            lambda lots: merge_lots(lots, "asset_type"),
            "portfolio_id",
        )
        self.answered = self._state("answered", RUN_COLUMNS, *self.KEY)
        self.unserved = self._state("unserved", UNSERVED_COLUMNS, *self.KEY)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process pending requests, marking them answered last so that an interrupted batch is fully reprocessed."""
        pending = materialize(deduplicate_requests(batch_df))
        if self.answered.exists():
            answered = look_up(self.answered, pending.select(REQUEST_KEY))
            pending = materialize(
                deduplicate_requests(pending.unionByName(answered)).join(
                    answered, [*REQUEST_KEY, "run_id"], "left_anti"
                )
            )
        if pending.isEmpty():
            return
        jobs = materialize(
            run_queue(
                pending, self.recipients.filter(near(pending.select("portfolio_id")))
            )
        )
        is_ready = col("status") == "ready"
        reports = render_requested_reports(
            jobs.filter(is_ready),
            self.holdings.near(pending, "portfolio_id"),
            self.quotes,
        )
        messages = reports.withColumns(
            {"subject": lit(SUBJECT), "content_type": lit(CONTENT_TYPE)}
        )
        self.table.upsert(messages, replacing=pending)

        reason = when(is_ready, "nothing_priced").otherwise(col("status"))
        unserved = jobs.join(
            self.table.read_last_write().select(REQUEST_KEY), REQUEST_KEY, "left_anti"
        )
        self.unserved.upsert(unserved.withColumn("reason", reason), replacing=pending)
        self.answered.upsert(pending)


class OutdatedRuns(UpsertJob):
    """Track report runs made stale by later quotes. Either input stream may lag behind the other.

    A run's counts are computed in full once, on arrival. After that, a new message only increments the counts of the
    runs it invalidates, without rereading their other holdings or earlier messages.
    """

    NAME = "outdated_runs"
    STREAMED = (REPORT_RUNS, QUOTE_FEED)
    FIXED = (POSITIONS,)
    KEY = ("run_id",)
    COLUMNS = "run_id BIGINT, portfolio_id BIGINT, messages BIGINT, symbols BIGINT, first_trade_date DATE, batch_id BIGINT"

    def __init__(self, spark: SparkSession, output_dir: str, positions: DataFrame):
        super().__init__(spark, output_dir)
        self.holdings = BucketedHoldings(
            self.folder, positions, distinct_tickers, "portfolio_id", "ticker"
        )
        self.runs = self._state("runs", RUN_COLUMNS, *RUN_KEY)
        self.messages = self._state(
            "messages", ARRIVAL_COLUMNS, "trade_date", "symbol", "message_id"
        )
        self.safe = self._state(
            "safe_periods", SAFE_PERIOD_COLUMNS, "run_date", "ticker"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write counts first and messages last, so that a retried batch still treats its messages as new."""
        is_run = col("run_id").isNotNull()
        is_late = col("symbol").isNotNull() & (
            col("received_at").cast("date") > col("trade_date")
        )
        incoming = materialize(
            add_run_date(batch_df.filter(is_run | is_late).distinct())
        )
        new_runs = filter_new_rows(self.runs, incoming.filter(is_run))
        new_messages = filter_new_rows(self.messages, incoming.filter(~is_run))

        increments = self._count_new_runs(new_runs, new_messages)
        prior_safe_periods = None
        if (
            self.safe.exists()
            and (
                affected_windows := Market(
                    safe_periods(new_messages).select(WINDOW_KEY)
                )
            ).row_count
        ):
            prior_safe_periods = look_up(self.safe, affected_windows.rows)
            affected_holdings = materialize(self.holdings.join(affected_windows))
            existing_runs = materialize(
                look_up(self.runs, affected_holdings.select(REQUEST_KEY))
            )
            increments.append(
                outdated_runs(
                    existing_runs,
                    new_messages,
                    distinct_tickers(affected_holdings),
                    earlier=prior_safe_periods,
                )
            )
        if increments:
            self._add(reduce(DataFrame.union, increments), batch_id)
        self.safe.upsert(safe_periods(new_messages, prior_safe_periods))
        self.runs.upsert(new_runs)
        self.messages.upsert(new_messages)

    def _count_new_runs(self, runs: DataFrame, messages: DataFrame) -> list[DataFrame]:
        portfolios = Market(runs.select("portfolio_id").distinct(), "portfolio_id")
        if not portfolios.row_count:
            return []
        holdings = self.holdings.join(portfolios)
        if self.messages.exists():
            messages = materialize(
                messages.unionByName(
                    look_up(self.messages, _quote_keys_for_runs(runs, holdings))
                )
            )
        return [outdated_runs(runs, messages, holdings)]

    def _add(self, counts: DataFrame, batch_id: int) -> None:
        """Add `counts` to the stored totals idempotently, skipping rows last updated by this `batch_id`."""
        if self.table.exists():
            counts = materialize(counts)
            counts = (
                counts.unionByName(
                    look_up(self.table, counts.select("run_id")),
                    allowMissingColumns=True,
                )
                .groupBy("run_id", "portfolio_id")
                .agg(
                    *(
                        F.sum(col_name).alias(col_name)
                        for col_name in ("messages", "symbols")
                    ),
                    *(
                        F.min(col_name).alias(col_name)
                        for col_name in ("first_trade_date", "batch_id")
                    ),
                )
                .filter(~col("batch_id").eqNullSafe(batch_id))
            )
        self.table.upsert(counts.withColumn("batch_id", lit(batch_id)))


def _quote_keys_for_runs(runs: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the `(symbol, trade_date)` keys covered by the runs' reporting windows."""
    windows = (
        holdings.join(runs.select(REQUEST_KEY).distinct(), "portfolio_id")
        .select("ticker", "run_date")
        .distinct()
    )
    trade_dates = array(
        *(date_sub("run_date", offset) for offset in range(1, WINDOW_DAYS + 1))
    )
    return materialize(
        windows.select(
            to_symbol("ticker").alias("symbol"),
            explode(trade_dates).alias("trade_date"),
        )
    )
