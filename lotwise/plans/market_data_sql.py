"""DuckDB SQL implementations of the market data queries."""

from lotwise.plans.inputs_sql import (
    BARS_CTES,
    CLOSES_CTES,
    CORRECTED_QUOTES_CTES,
    DAILY_RETURNS_CTES,
    PANELS_CTES,
    TICKER_FROM_SYMBOL,
    TRADING_DAYS_CTE,
    LATEST_MESSAGES_CTE,
    build_bars_ctes,
    finite_or_null,
    safe_divide,
)

_FINITE_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}"
    for name in ("open", "high", "low", "close", "adj_close", "dividends")
)
_MEASURES_STRUCT = "struct_pack(open, high, low, close, adj_close, volume, dividends)"

WEEKLY_BARS_SQL = f"""
WITH {BARS_CTES}
SELECT symbol, week_start, {TICKER_FROM_SYMBOL} AS ticker, base AS open, price AS close, dividends,
       move AS return_pct, days
FROM bars"""

HELD_SYMBOLS_SQL = """
SELECT * FROM (
    SELECT ticker || '.SA' AS symbol, count(*) AS lots, count(DISTINCT portfolio_id) AS portfolios,
           true AS with_dividends
    FROM positions WHERE ticker IS NOT NULL GROUP BY ticker
    UNION ALL VALUES ('^BVSP', 0, 0, false), ('^DJI', 0, 0, false)
)
LEFT JOIN (SELECT symbol, max(trade_date) AS last_quoted FROM daily_quotes GROUP BY symbol) USING (symbol)"""

UNPIVOT_PRICE_PANELS_SQL = f"""
WITH {PANELS_CTES}
SELECT download_id, week_start, symbol, {TICKER_FROM_SYMBOL} AS ticker, base AS open, price AS close, dividends,
       move AS return_pct
FROM panel_bars"""

MERGE_QUOTE_FEED_SQL = f"""
WITH {LATEST_MESSAGES_CTE},
held AS (SELECT DISTINCT symbol, trade_date, {_MEASURES_STRUCT} AS was FROM (SELECT * REPLACE ({_FINITE_COLUMNS}) FROM daily_quotes)),
sent AS (SELECT symbol, trade_date, message_id, {_MEASURES_STRUCT} AS now FROM (SELECT * REPLACE ({_FINITE_COLUMNS}) FROM winners))
SELECT symbol, trade_date, unnest(coalesce(now, was)), message_id,
       CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NOT NULL AND now IS DISTINCT FROM was THEN 'updated'
            ELSE 'kept' END AS action
FROM held FULL JOIN sent USING (symbol, trade_date)"""

REFRESH_WEEKLY_BARS_SQL = f"""
WITH {BARS_CTES}, {CORRECTED_QUOTES_CTES}, {build_bars_ctes("corrected", "new_bars")}
SELECT symbol, week_start,
       CASE WHEN o.base IS NULL THEN 'inserted' WHEN n.base IS NULL THEN 'deleted'
            WHEN greatest(abs(n.base - o.base), abs(n.price - o.price), abs(n.dividends - o.dividends)) > 1e-9
                THEN 'updated' END AS action,
       n.base AS open, n.price AS close, n.dividends, n.move AS return_pct
FROM bars o FULL JOIN new_bars n USING (symbol, week_start)
WHERE action IS NOT NULL"""

VALIDATE_QUOTES_SQL = f"""
SELECT * FROM (
    SELECT symbol, trade_date, unnest([
        CASE WHEN open IS NULL OR close IS NULL OR adj_close IS NULL THEN 'missing_price' END,
        CASE WHEN open <= 0 OR close <= 0 OR adj_close <= 0 THEN 'non_positive_price' END,
        CASE WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range' END,
        CASE WHEN dividends < 0 THEN 'negative_dividend' END,
        CASE WHEN isodow(trade_date) > 5 THEN 'weekend' END,
        CASE WHEN copies > 1 THEN 'repeated' END
    ]) AS rule, copies
    FROM (SELECT * REPLACE ({_FINITE_COLUMNS}), count(*) AS copies FROM daily_quotes GROUP BY ALL)
)
WHERE rule IS NOT NULL"""

QUOTE_GAPS_SQL = f"""
WITH {CLOSES_CTES}, {TRADING_DAYS_CTE},
grid AS (
    SELECT symbol, trade_date, close, count(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS priced_so_far
    FROM prices CROSS JOIN trading_days LEFT JOIN closes USING (symbol, trade_date)
    WHERE ends_with(symbol, '.SA')
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INTEGER AS days,
       max(trade_date) = (SELECT max(trade_date) FROM trading_days) AS ongoing
FROM grid WHERE close IS NULL AND priced_so_far > 0 GROUP BY symbol, priced_so_far"""

PRICE_SPIKES_SQL = f"""
WITH {DAILY_RETURNS_CTES},
centres AS (SELECT symbol, median(daily_return) AS centre FROM daily_returns GROUP BY symbol HAVING count(*) >= 20),
spreads AS (
    SELECT symbol, centre, median(abs(daily_return - centre)) AS spread
    FROM daily_returns JOIN centres USING (symbol) GROUP BY symbol, centre
)
SELECT symbol, trade_date, daily_return, (daily_return - centre) / spread AS score
FROM daily_returns JOIN spreads USING (symbol) WHERE spread >= 1e-9 AND abs(score) > 10"""

REBUILD_ADJUSTED_CLOSE_SQL = f"""
WITH {CLOSES_CTES},
cuts AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS earlier,
           CASE WHEN isfinite(dividends) AND dividends > 0 AND dividends < earlier
                THEN 1 - dividends / earlier ELSE 1 END AS cut
    FROM closes
),
factors AS (
    SELECT *, coalesce(product(cut) OVER later, 1) AS factor FROM cuts
    WINDOW later AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT symbol, trade_date, factor, close * factor AS rebuilt_close,
       coalesce(abs({finite_or_null("adj_close")} - rebuilt_close) > 0.001 * rebuilt_close, true) AS mismatch
FROM factors"""

ROLLING_VOLATILITY_SQL = f"""
WITH {DAILY_RETURNS_CTES}
SELECT symbol, trade_date, daily_return,
       CASE WHEN count(*) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS window_volatility,
       sqrt(list_reduce(list(daily_return * daily_return) OVER ever, lambda v, square: 0.94 * v + 0.06 * square))
           AS fading_volatility
FROM daily_returns
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
       ever AS (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"""

TRAILING_DIVIDEND_YIELD_SQL = f"""
WITH {BARS_CTES},
paid AS (
    SELECT DISTINCT symbol, trade_date, dividends AS cash FROM daily_quotes
    WHERE isodow(trade_date) <= 5 AND isfinite(dividends) AND dividends > 0
)
SELECT symbol, week_start, count(*)::INTEGER AS payments, sum(cash) AS dividends, max(trade_date) AS last_paid,
       {safe_divide("sum(cash)", "price")} * 100 AS yield_pct
FROM bars JOIN paid USING (symbol) WHERE trade_date BETWEEN week_start - 12 * 7 AND week_start + 6
GROUP BY symbol, week_start, price"""

INDEX_SENSITIVITY_SQL = f"""
WITH {DAILY_RETURNS_CTES},
points AS (
    SELECT s.symbol, s.daily_return AS y, b.daily_return AS b, d.daily_return AS d
    FROM daily_returns s JOIN daily_returns b USING (trade_date) JOIN daily_returns d USING (trade_date)
    WHERE ends_with(s.symbol, '.SA') AND b.symbol = '^BVSP' AND d.symbol = '^DJI'
),
own_parts AS (
    SELECT *, b - d * regr_slope(b, d) OVER history AS own_b, d - b * regr_slope(d, b) OVER history AS own_d
    FROM points WINDOW history AS (PARTITION BY symbol)
),
slopes AS (
    SELECT symbol, regr_slope(y, own_b) AS beta_bvsp, regr_slope(y, own_d) AS beta_dji
    FROM own_parts WHERE symbol IN (SELECT symbol FROM points GROUP BY symbol HAVING count(*) >= 30) GROUP BY symbol
)
SELECT symbol, count(*)::INTEGER AS days, avg(y - beta_bvsp * b - beta_dji * d) AS alpha, beta_bvsp, beta_dji,
       sqrt(var_pop(y - beta_bvsp * b - beta_dji * d) * days / (days - 3)) AS residual_volatility
FROM points JOIN slopes USING (symbol) GROUP BY symbol, beta_bvsp, beta_dji"""

BACKFILL_BAR_HISTORY_SQL = f"""
WITH {BARS_CTES}, {PANELS_CTES},
offers AS (
    SELECT symbol, week_start, 'panel' AS source, download_id, fetched_at, base, price, dividends, move
    FROM panel_bars JOIN price_panels USING (download_id)
    WHERE isodow(week_start) = 1 AND base IS NOT NULL AND price IS NOT NULL AND dividends IS NOT NULL
    UNION ALL
    SELECT symbol, week_start, 'quotes', NULL, NULL, base, price, dividends, move FROM bars
),
chosen AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY symbol, week_start
        ORDER BY source = 'quotes' DESC, base > 0 AND price > 0 DESC, fetched_at DESC, download_id DESC
    ) = 1
)
SELECT symbol, week_start, c.source, c.download_id, c.base AS open, c.price AS close, c.dividends,
       {finite_or_null("c.move")} AS return_pct, count(o.download_id) AS downloads,
       count(o.download_id) FILTER (
           greatest(abs(o.base - c.base), abs(o.price - c.price), abs(o.dividends - c.dividends)) > 1e-9
       ) AS conflicts
FROM chosen c JOIN offers o USING (symbol, week_start) GROUP BY ALL"""
