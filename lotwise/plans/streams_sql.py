"""DuckDB SQL batch equivalents of the streaming jobs' final tables."""

from lotwise.plans.inputs_sql import (
    PORTFOLIO_RETURN,
    TOTAL_VALUE,
    LATEST_MESSAGES_CTE,
    build_bars_ctes,
    build_lots_cte,
    build_latest_messages_cte,
)

_BAR_COLUMNS = (
    "symbol, week_start, base AS open, price AS close, dividends, move AS return_pct"
)

STREAM_WEEKLY_BARS_SQL = f"WITH {LATEST_MESSAGES_CTE}, {build_bars_ctes('winners')} SELECT {_BAR_COLUMNS}, days FROM bars"

STREAM_CLOSED_WEEK_BARS_SQL = f"""
WITH in_time AS (SELECT * FROM quote_feed WHERE received_at < date_trunc('week', trade_date)::DATE + 8),
{build_latest_messages_cte("in_time")}, {build_bars_ctes("winners")}
SELECT {_BAR_COLUMNS} FROM bars WHERE week_start + 8 <= (SELECT max(received_at) FROM quote_feed)"""

STREAM_LATEST_PRICES_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT symbol, trade_date, close, message_id, lead(close) OVER newest_first AS previous_close,
       (close - previous_close) / previous_close * 100 AS change_pct
FROM winners WHERE isodow(trade_date) <= 5 AND isfinite(close) AND close > 0
WINDOW newest_first AS (PARTITION BY symbol ORDER BY trade_date DESC)
QUALIFY row_number() OVER newest_first = 1"""

STREAM_PORTFOLIO_RETURNS_SQL = f"""
WITH {LATEST_MESSAGES_CTE}, {build_bars_ctes("winners")}, {build_lots_cte("bars")}
SELECT portfolio_id, week_start, count(*) AS lots, {TOTAL_VALUE} AS total_value, {PORTFOLIO_RETURN} AS return_pct
FROM lots GROUP BY portfolio_id, week_start"""

STREAM_DIVIDEND_NOTICES_SQL = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT portfolio_id, ticker, trade_date, sum(quantity) AS quantity, dividends, sum(p.quantity) * dividends AS cash
FROM positions p JOIN winners ON symbol = ticker || '.SA'
WHERE isodow(trade_date) <= 5 AND isfinite(dividends) AND dividends > 0 AND isfinite(p.quantity) AND p.quantity > 0
GROUP BY portfolio_id, ticker, trade_date, dividends"""

STREAM_FEED_HEALTH_SQL = """
SELECT received_at::DATE AS received_date, hour(received_at)::INTEGER AS received_hour, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (
           symbol IS NULL OR trade_date IS NULL OR close IS NULL OR NOT isfinite(close) OR close <= 0
       ) AS broken,
       count(DISTINCT message_id) FILTER (received_at::DATE - trade_date > 1) AS late,
       max(received_at::DATE - trade_date)::INTEGER AS max_delay_days
FROM quote_feed GROUP BY received_date, received_hour"""

STREAM_RUN_QUEUE_SQL = """
SELECT portfolio_id, run_date, first_run AS run_id, requests, run_date - 5 AS period_start, run_date - 1 AS period_end,
       first_sender AS sender, recipient,
       CASE WHEN coalesce(recipient, '') = '' THEN 'no_recipient' WHEN coalesce(first_sender, '') = '' THEN 'no_sender'
            ELSE 'ready' END AS status
FROM (
    SELECT portfolio_id, requested_at::DATE AS run_date, count(DISTINCT run_id) AS requests,
           first(run_id ORDER BY requested_at, run_id) AS first_run,
           first(sender ORDER BY requested_at, run_id) AS first_sender
    FROM report_runs GROUP BY portfolio_id, run_date
)
LEFT JOIN recipients USING (portfolio_id)"""

STREAM_OUTDATED_RUNS_SQL = """
SELECT run_id, portfolio_id, count(DISTINCT message_id) AS messages, count(DISTINCT symbol) AS symbols,
       min(trade_date) AS first_trade_date
FROM report_runs
JOIN (SELECT DISTINCT portfolio_id, ticker || '.SA' AS symbol FROM positions) USING (portfolio_id)
JOIN quote_feed USING (symbol)
WHERE trade_date BETWEEN requested_at::DATE - 5 AND requested_at::DATE - 1
  AND received_at > requested_at AND received_at <= requested_at + INTERVAL 168 HOUR
GROUP BY run_id, portfolio_id"""
