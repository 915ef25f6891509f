"""DuckDB SQL implementations of the portfolio performance and risk queries."""

from lotwise.plans.inputs_sql import (
    CLOSES_CTES,
    DAILY_RETURNS_CTES,
    INDEX_SYMBOLS,
    RETURNS_CTES,
    safe_divide,
)

_CUMULATIVE_WINDOW = "OVER (PARTITION BY portfolio_id ORDER BY week_start)"

_INDEX_COMPARISON_CTES = f"""{RETURNS_CTES},
    contests AS (
        SELECT portfolio_id, symbol AS index_symbol, week_start, return_pct, move, return_pct - move > 1e-9 AS won
        FROM returns JOIN bars USING (week_start) WHERE symbol IN {INDEX_SYMBOLS} AND move IS NOT NULL
    )"""

_WEIGHTS_CTES = f"""{CLOSES_CTES},
    worths AS (
        SELECT portfolio_id, ticker, sum(quantity) * price AS worth
        FROM positions JOIN prices ON symbol = ticker || '.SA' WHERE isfinite(quantity) AND quantity > 0
        GROUP BY portfolio_id, ticker, price
    ),
    weights AS (
        SELECT *, sum(worth) OVER whole AS total, worth / total AS weight, count(*) OVER whole AS held,
               row_number() OVER (PARTITION BY portfolio_id ORDER BY worth DESC) AS place
        FROM worths WINDOW whole AS (PARTITION BY portfolio_id)
    )"""

GROWTH_AGAINST_INDICES_SQL = f"""
WITH {RETURNS_CTES}
SELECT portfolio_id, week_start, product(1 + return_pct / 100) {_CUMULATIVE_WINDOW} AS growth,
       product(coalesce(1 + bvsp.move / 100, 1)) {_CUMULATIVE_WINDOW} AS bvsp_growth,
       product(coalesce(1 + dji.move / 100, 1)) {_CUMULATIVE_WINDOW} AS dji_growth
FROM returns
LEFT JOIN (SELECT * FROM bars WHERE symbol = '^BVSP') bvsp USING (week_start)
LEFT JOIN (SELECT * FROM bars WHERE symbol = '^DJI') dji USING (week_start)"""

PORTFOLIO_PEER_RANKS_SQL = f"""
WITH {RETURNS_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY week_start) AS peers,
           count(*) OVER (
               PARTITION BY week_start ORDER BY return_pct RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 FOLLOWING
           ) AS not_ahead
    FROM returns
)
SELECT portfolio_id, week_start, return_pct, peers - not_ahead + 1 AS rank, peers,
       (10 * (peers - not_ahead) // peers + 1)::INTEGER AS decile
FROM counted"""

INDEX_BEATING_STREAKS_SQL = f"""
WITH {_INDEX_COMPARISON_CTES},
wins AS (
    SELECT *, lag(week_start) OVER in_order IS DISTINCT FROM week_start - 7 AS begins FROM contests WHERE won
    WINDOW in_order AS (PARTITION BY portfolio_id, index_symbol ORDER BY week_start)
),
streaks AS (
    SELECT portfolio_id, index_symbol,
           max(week_start) FILTER (begins) OVER (PARTITION BY portfolio_id, index_symbol ORDER BY week_start) AS since,
           (week_start - since) // 7 + 1 AS length
    FROM wins
),
longest AS (
    SELECT * FROM streaks
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, index_symbol ORDER BY length DESC, since) = 1
)
SELECT portfolio_id, index_symbol, count(*)::INTEGER AS weeks, count(*) FILTER (won)::INTEGER AS wins,
       coalesce(length, 0)::INTEGER AS longest_streak, since AS streak_start
FROM contests LEFT JOIN longest USING (portfolio_id, index_symbol) GROUP BY portfolio_id, index_symbol, length, since"""

PORTFOLIO_DRAWDOWNS_SQL = f"""
WITH {RETURNS_CTES},
curve AS (SELECT *, product(1 + return_pct / 100) {_CUMULATIVE_WINDOW} AS growth FROM returns),
peaks AS (SELECT *, greatest(1, max(growth) {_CUMULATIVE_WINDOW}) AS peak FROM curve)
SELECT portfolio_id, count(*)::INTEGER AS weeks, max(100 * (1 - growth / peak)) AS max_drawdown_pct,
       arg_max(peak, week_start) AS peak_growth, arg_max(growth, week_start) AS final_growth,
       min(return_pct) AS worst_week_pct
FROM peaks GROUP BY portfolio_id"""

PORTFOLIO_RISK_AGAINST_INDEX_SQL = f"""
WITH {_INDEX_COMPARISON_CTES}
SELECT portfolio_id, index_symbol, count(*)::INTEGER AS weeks, stddev_samp(return_pct) AS volatility_pct,
       avg(return_pct - move) AS excess_pct, stddev_samp(return_pct - move) AS tracking_error_pct,
       {safe_divide("covar_samp(return_pct, move)", "var_samp(move)")} AS beta
FROM contests GROUP BY portfolio_id, index_symbol HAVING count(*) >= 3"""

PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH {DAILY_RETURNS_CTES},
history AS (SELECT DISTINCT trade_date FROM daily_returns),
exposures AS (
    SELECT portfolio_id, symbol, quantity * price AS exposure
    FROM positions
    JOIN (SELECT symbol, arg_max(adj_close, trade_date) AS price FROM priced_days GROUP BY symbol)
        ON symbol = ticker || '.SA'
    WHERE isfinite(quantity)
),
worst AS (
    SELECT portfolio_id, -sum(exposure * coalesce(daily_return, 0)) AS loss
    FROM exposures CROSS JOIN history LEFT JOIN daily_returns USING (symbol, trade_date)
    GROUP BY portfolio_id, trade_date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC)
        <= (SELECT ceil(count(*) / 20) FROM history)
)
SELECT * FROM (SELECT portfolio_id, sum(exposure) AS exposure FROM exposures GROUP BY ALL)
LEFT JOIN (SELECT portfolio_id, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall FROM worst GROUP BY ALL)
    USING (portfolio_id)"""

PORTFOLIO_CONCENTRATION_SQL = f"""
WITH {_WEIGHTS_CTES}
SELECT portfolio_id, count(*) AS tickers, sum(worth) AS total_value, max(weight) AS top_weight,
       sum(weight) FILTER (place <= 3) AS top_three_weight, 1 / sum(weight * weight) AS effective_tickers
FROM weights GROUP BY portfolio_id"""

CAPPED_WEIGHTS_SQL = f"""
WITH {_WEIGHTS_CTES},
trials AS (
    SELECT *, greatest(0.2::DOUBLE, 1 / held) AS cap,
           (1 - (place - 1) * cap) / sum(weight) OVER (PARTITION BY portfolio_id ORDER BY place DESC) AS scale
    FROM weights
),
first_fits AS (
    SELECT portfolio_id, arg_min(scale, place) AS factor FROM trials WHERE scale * weight <= cap + 1e-12 GROUP BY ALL
)
SELECT portfolio_id, ticker, weight, least(cap, factor * weight) AS capped_weight, capped_weight * total AS target_value
FROM trials JOIN first_fits USING (portfolio_id)"""
