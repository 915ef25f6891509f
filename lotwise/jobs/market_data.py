"""Jobs that ingest market data: daily quotes, the update feed and archived wide-format price panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lotwise.functions.dates import monday_of
from lotwise.functions.text import to_ticker
from lotwise.jobs.outputs import Outputs
from lotwise.operators.bar_history import (
    SOURCE_QUOTES,
    bar_candidates,
    consolidate_bars,
)
from lotwise.operators.bars import (
    BAR_KEY,
    null_non_finite,
    get_quoted_weeks,
    resample_weekly,
    weekly_bars,
)
from lotwise.operators.calendar import collect_distinct_weeks
from lotwise.operators.quote_feed import (
    QUOTE_KEY,
    diff_bars,
    rebuild_affected_bars,
    upsert_quotes,
    has_quote_key,
    get_quote_updates,
    filter_quotes_by_bar_keys,
    get_affected_bar_keys,
)
from lotwise.operators.quote_quality import explode_rule_violations, check_quotes
from lotwise.operators.skew import join_lookup
from lotwise.sources.panels import (
    panel_bars,
    parse_panels,
    rejected_panels,
    unpivot_quotes,
)
from lotwise.sources.tables import (
    DAILY_QUOTES,
    PRICE_PANELS,
    QUOTE_FEED,
    RANGE_AND_VOLUME,
)
from lotwise.workspace import materialize


def store_weekly_bars(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the adjusted weekly bars for the weeks covered by the quotes, preserving merged feed corrections."""
    outputs = Outputs(spark, output_dir)
    quotes = DAILY_QUOTES.read(spark, data_dir)
    if outputs.quote_history.exists():
        quotes = upsert_quotes(quotes, _get_feed_corrections(outputs))
    outputs.weekly_bars.replace_weeks(
        _with_ticker(weekly_bars(quotes)), get_quoted_weeks(quotes)
    )
    return outputs.weekly_bars.read()


def refresh_bars(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge the feed into the quote history, rebuild the affected bars, and return those that changed.

    Earlier corrections are persisted in the history, so the feed only needs to contain new ones, in any order. The bars
    table is built first if it does not exist.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.weekly_bars
    if not table.exists():
        store_weekly_bars(spark, data_dir, output_dir)
    _merge_into_history(spark, data_dir, outputs)
    affected_keys = materialize(get_affected_bar_keys(QUOTE_FEED.read(spark, data_dir)))
    corrections = filter_quotes_by_bar_keys(
        _get_feed_corrections(outputs), affected_keys
    )
    new_bars = materialize(
        rebuild_affected_bars(DAILY_QUOTES.read(spark, data_dir), corrections)
    )
    changes = materialize(
        diff_bars(
            table.read_weeks_of(affected_keys).join(
                affected_keys, BAR_KEY, "left_semi"
            ),
            new_bars,
        )
    )
    table.upsert(_with_ticker(new_bars), replacing=affected_keys)
    return changes


def merge_feed(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert the feed into the quote history, which is initialized from `daily_quotes`.

    Returns the full history with the `action` this merge applied to each quote. Each stored quote records its source
    message, so an older message never overwrites a newer one, even across runs.
    """
    outputs = Outputs(spark, output_dir)
    actions = _merge_into_history(spark, data_dir, outputs).select(*QUOTE_KEY, "action")
    merged = (
        outputs.quote_history.read()
        .join(actions, QUOTE_KEY, "left")
        .fillna({"action": "kept"})
    )
    return merged.select(*DAILY_QUOTES.columns, "message_id", "action")


def screen_quotes(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate daily quotes, split them into clean and quarantine tables, and return the rule violations."""
    outputs = Outputs(spark, output_dir)
    quotes = DAILY_QUOTES.read(spark, data_dir, *RANGE_AND_VOLUME)
    checked_quotes = materialize(
        check_quotes(quotes).withColumn("week_start", monday_of("trade_date"))
    )
    outputs.rejected_quotes.replace_weeks(
        checked_quotes.filter("NOT is_clean"), covered=checked_quotes
    )
    outputs.clean_quotes.replace_weeks(
        checked_quotes.filter("is_clean"), covered=checked_quotes
    )
    return explode_rule_violations(checked_quotes)


def import_price_panels(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load wide-format price panels as one bar per symbol and week, and quarantine panels that produce no bars."""
    outputs = Outputs(spark, output_dir)
    panels = parse_panels(PRICE_PANELS.read(spark, data_dir))
    outputs.rejected_panels.upsert(rejected_panels(panels))
    outputs.panel_bars.upsert(_with_ticker(panel_bars(unpivot_quotes(panels))))
    return outputs.panel_bars.read()


def backfill_bars(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge price panels and daily quotes into the weekly bar history, and quarantine unusable panels.

    All downloaded bars are persisted, so the input only needs to contain additional downloads, regardless of age. Only
    bars affected by the input are recomputed. Bars built from quotes are kept even if the input no longer has them.
    """
    outputs = Outputs(spark, output_dir)
    quotes = DAILY_QUOTES.read(spark, data_dir)
    downloads = PRICE_PANELS.read(spark, data_dir, "fetched_at")
    panels = parse_panels(downloads)
    outputs.rejected_panels.upsert(rejected_panels(panels))
    outputs.bar_candidates.upsert(
        bar_candidates(panel_bars(unpivot_quotes(panels)), downloads)
    )

    quote_bar_keys = resample_weekly(quotes).select(BAR_KEY)
    affected_keys = materialize(
        outputs.bar_candidates.read_last_write()
        .select(BAR_KEY)
        .union(quote_bar_keys)
        .distinct()
    )
    in_affected_weeks = col("week_start").isin(collect_distinct_weeks(affected_keys))
    candidates, existing_bars = (
        join_lookup(table.read(in_affected_weeks), affected_keys, BAR_KEY, "left_semi")
        for table in (outputs.bar_candidates, outputs.bar_history)
    )
    retained_bars = existing_bars.filter(col("source") == SOURCE_QUOTES).join(
        quote_bar_keys, BAR_KEY, "left_anti"
    )
    quote_bars = weekly_bars(quotes).unionByName(
        retained_bars, allowMissingColumns=True
    )
    outputs.bar_history.upsert(
        consolidate_bars(candidates, quote_bars), replacing=affected_keys
    )
    return outputs.bar_history.read()


def _merge_into_history(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Upsert and return feed messages newer than the stored quotes. Quarantine messages with a missing quote key."""
    history = outputs.quote_history
    if not history.exists():
        quotes = null_non_finite(
            DAILY_QUOTES.read(spark, data_dir, *RANGE_AND_VOLUME)
        ).dropDuplicates(QUOTE_KEY)
        history.overwrite(
            quotes.withColumns({"message_id": lit(None), "received_at": lit(None)})
        )

    messages = QUOTE_FEED.read(spark, data_dir, *RANGE_AND_VOLUME)
    reason = when(col("symbol").isNull(), "no_symbol").otherwise("no_trade_date")
    invalid_messages = messages.filter(~has_quote_key()).join(
        outputs.rejected_messages.read(), "message_id", "left_anti"
    )
    if not invalid_messages.isEmpty():
        outputs.rejected_messages.upsert(
            invalid_messages.distinct().withColumn("reason", reason)
        )
    updates = materialize(get_quote_updates(history.read(), messages))
    if not updates.isEmpty():
        history.upsert(updates)
    return updates


def _get_feed_corrections(outputs: Outputs) -> DataFrame:
    """Return the quote history rows that came from the feed."""
    return outputs.quote_history.read().filter(col("message_id").isNotNull())


def _with_ticker(bars: DataFrame) -> DataFrame:
    return bars.withColumn("ticker", to_ticker("symbol"))
