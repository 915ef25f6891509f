"""DuckDB SQL for all-pairs symbol correlation, the only model query expressible in SQL."""

from lotwise.plans.inputs_sql import DAILY_RETURNS_CTES

CORRELATED_SYMBOLS_SQL = f"""
WITH {DAILY_RETURNS_CTES},
series AS (
    SELECT symbol, trade_date, coalesce(daily_return, 0) AS daily_return
    FROM (SELECT symbol FROM daily_returns GROUP BY symbol HAVING count(*) >= 60)
    CROSS JOIN (SELECT DISTINCT trade_date FROM daily_returns)
    LEFT JOIN daily_returns USING (symbol, trade_date)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.daily_return, b.daily_return) AS correlation
FROM series a JOIN series b USING (trade_date) WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING isfinite(correlation) AND correlation >= 0.9"""
