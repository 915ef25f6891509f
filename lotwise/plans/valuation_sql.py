"""The valuation queries in DuckDB SQL."""

from lotwise.plans.inputs_sql import (
    BARS_CTES,
    CLOSES_CTES,
    CORRECTED_QUOTES_CTES,
    EXPORTS_CTES,
    LOTS_CTES,
    PANELS_CTES,
    PORTFOLIO_RETURN,
    RETURNS_CTES,
    TOTAL_VALUE,
    TRADING_DAYS_CTE,
    build_bars_ctes,
    finite_or_null,
    build_lots_cte,
    safe_divide,
)

PORTFOLIO_VALUES_SQL = f"""
WITH {RETURNS_CTES}
SELECT portfolio_id, week_start, total_value, return_pct, priced_lots, held - priced_lots AS unpriced_lots
FROM returns JOIN (SELECT portfolio_id, count(ticker) AS held FROM positions GROUP BY ALL) USING (portfolio_id)"""

POSITION_WEIGHTS_SQL = f"""
WITH {RETURNS_CTES}
SELECT portfolio_id, week_start, ticker, asset_type, quantity, quantity * price AS market_value,
       {safe_divide("market_value", "total_value")} AS weight, move * weight AS contribution_pct
FROM lots JOIN returns USING (portfolio_id, week_start)"""

COMPLETE_BASKET_WEEKS_SQL = f"""
WITH {LOTS_CTES}
SELECT portfolio_id, week_start, tickers, {PORTFOLIO_RETURN} AS return_pct
FROM lots JOIN (SELECT portfolio_id, count(DISTINCT ticker) AS tickers FROM positions GROUP BY ALL) USING (portfolio_id)
GROUP BY portfolio_id, week_start, tickers HAVING count(DISTINCT ticker) = tickers"""

PANEL_PORTFOLIO_RETURNS_SQL = f"""
WITH {PANELS_CTES}
SELECT download_id, week_start, b.portfolio_id, count(*) AS lots, {TOTAL_VALUE} AS total_value,
       {PORTFOLIO_RETURN} AS return_pct
FROM panel_bars b
ANTI JOIN (SELECT * FROM panel_cells WHERE value IS NULL) USING (download_id, week_start)
JOIN (SELECT portfolio_id, ticker, {finite_or_null("quantity")} AS quantity FROM positions) p
    ON p.portfolio_id = b.portfolio_id AND symbol = ticker || '.SA'
WHERE base IS NOT NULL AND price IS NOT NULL
GROUP BY download_id, week_start, b.portfolio_id"""

BUY_AND_HOLD_RETURNS_SQL = f"""
WITH {LOTS_CTES}
SELECT portfolio_id, week_start, {PORTFOLIO_RETURN} AS reported_pct,
       {safe_divide("100 * sum(quantity * (price - base))", "sum(quantity * base)")} AS held_pct,
       {safe_divide("100 * sum(quantity * (price - base + dividends))", "sum(quantity * base)")} AS with_dividends_pct
FROM lots GROUP BY portfolio_id, week_start"""

ASSET_TYPE_ATTRIBUTION_SQL = f"""
WITH {RETURNS_CTES},
kinds AS (
    SELECT portfolio_id, week_start, asset_type, {TOTAL_VALUE} AS market_value,
           coalesce(sum(move * quantity * price), 0) AS gain
    FROM lots GROUP BY portfolio_id, week_start, asset_type
)
SELECT portfolio_id, week_start, asset_type, market_value, {safe_divide("market_value", "total_value")} AS weight,
       {safe_divide("gain", "market_value")} AS return_pct, {safe_divide("gain", "total_value")} AS contribution_pct
FROM kinds JOIN returns USING (portfolio_id, week_start)"""

POINT_IN_TIME_RETURNS_SQL = f"""
WITH {BARS_CTES}, {EXPORTS_CTES},
in_force AS (
    SELECT portfolio_id, week_start, max(export_date) AS export_date
    FROM exports JOIN (SELECT DISTINCT week_start FROM bars) ON export_date <= week_start GROUP BY ALL
)
SELECT portfolio_id, f.week_start, export_date, {TOTAL_VALUE} AS total_value, {PORTFOLIO_RETURN} AS return_pct
FROM in_force f JOIN export_lots USING (portfolio_id, export_date)
JOIN bars b ON b.symbol = ticker || '.SA' AND b.week_start = f.week_start
GROUP BY portfolio_id, f.week_start, export_date"""

RESTATED_PORTFOLIO_RETURNS_SQL = f"""
WITH {RETURNS_CTES}, {CORRECTED_QUOTES_CTES}, {build_bars_ctes("corrected", "new_bars")}, {build_lots_cte("new_bars", "new_lots")}
SELECT portfolio_id, week_start, return_pct AS old_pct, new_pct
FROM returns
JOIN (SELECT portfolio_id, week_start, {PORTFOLIO_RETURN} AS new_pct FROM new_lots GROUP BY portfolio_id, week_start)
    USING (portfolio_id, week_start)
WHERE abs(new_pct - return_pct) > 0.005"""

DAILY_PORTFOLIO_VALUES_SQL = f"""
WITH {CLOSES_CTES}, {TRADING_DAYS_CTE},
carried AS (
    SELECT g.symbol, g.trade_date, c.close, c.trade_date AS priced_on
    FROM (SELECT * FROM prices CROSS JOIN trading_days) g
    ASOF JOIN closes c ON c.symbol = g.symbol AND c.trade_date <= g.trade_date
)
SELECT portfolio_id, trade_date, sum(quantity * close) AS total_value, count(*) AS priced_lots,
       count(*) FILTER (priced_on < trade_date) AS stale_lots
FROM positions JOIN carried ON symbol = ticker || '.SA' WHERE isfinite(quantity) GROUP BY portfolio_id, trade_date"""

DIVIDEND_INCOME_SQL = """
SELECT *, sum(income) OVER (PARTITION BY portfolio_id, year(month_start) ORDER BY month_start) AS year_to_date
FROM (
    SELECT portfolio_id, date_trunc('month', trade_date)::DATE AS month_start, sum(quantity * dividends) AS income,
           count(DISTINCT ticker) AS payers
    FROM positions JOIN (SELECT DISTINCT * FROM daily_quotes) ON symbol = ticker || '.SA'
    WHERE isfinite(quantity) AND isfinite(dividends) AND dividends > 0 AND isodow(trade_date) <= 5
    GROUP BY portfolio_id, month_start
)"""

AVERAGE_COST_GAINS_SQL = f"""
WITH RECURSIVE {EXPORTS_CTES}, {CLOSES_CTES},
amounts AS (
    SELECT portfolio_id, ticker, ticker || '.SA' AS symbol, export_date,
           greatest(coalesce(round(sum(quantity), 6), 0), 0) AS amount
    FROM exports
    JOIN (SELECT DISTINCT portfolio_id, ticker FROM export_lots WHERE ticker IS NOT NULL) USING (portfolio_id)
    LEFT JOIN export_lots USING (portfolio_id, export_date, ticker)
    GROUP BY ALL
),
trades AS MATERIALIZED (
    SELECT portfolio_id, ticker, amount,
           coalesce(arg_max(close, trade_date) FILTER (trade_date <= export_date), arg_min(close, trade_date)) AS price,
           row_number() OVER (PARTITION BY portfolio_id, ticker ORDER BY export_date) AS step
    FROM amounts JOIN closes USING (symbol) GROUP BY portfolio_id, ticker, export_date, amount
),
books AS (
    SELECT portfolio_id, ticker, step, amount AS held, amount * price AS cost, 0::DOUBLE AS realised, cost AS bought
    FROM trades WHERE step = 1
    UNION ALL
    SELECT portfolio_id, ticker, t.step, amount,
           if(amount < held, cost * amount / held, cost + (amount - held) * price),
           realised + if(amount < held, (held - amount) * (price - cost / held), 0),
           bought + greatest(amount - held, 0) * price
    FROM books b JOIN trades t USING (portfolio_id, ticker) WHERE t.step = b.step + 1
)
SELECT portfolio_id, ticker, held AS quantity, {safe_divide("cost", "held")} AS average_cost,
       if(abs(realised) < 1e-9 * bought, 0, realised) AS realised_gain,
       if(abs(held * price - cost) < 1e-9 * bought, 0, held * price - cost) AS unrealised_gain
FROM books JOIN prices ON symbol = ticker || '.SA' WHERE bought > 0
QUALIFY step = max(step) OVER (PARTITION BY portfolio_id, ticker)"""

MONTHLY_STATEMENTS_SQL = f"""
WITH {EXPORTS_CTES}, {CLOSES_CTES},
months AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start FROM daily_quotes
    UNION SELECT date_trunc('month', export_date)::DATE FROM exports
),
amounts AS MATERIALIZED (
    SELECT portfolio_id, ticker || '.SA' AS symbol, export_date, coalesce(next_date, DATE '9999-12-31') AS next_date,
           coalesce(round(sum(quantity), 6), 0) AS amount
    FROM exports
    JOIN (SELECT DISTINCT portfolio_id, ticker FROM export_lots SEMI JOIN prices ON symbol = ticker || '.SA')
        USING (portfolio_id)
    LEFT JOIN export_lots USING (portfolio_id, export_date, ticker)
    GROUP BY ALL
),
events AS (
    SELECT portfolio_id, symbol, export_date AS day, 'trade' AS kind,
           amount - lag(amount, 1, 0) OVER (PARTITION BY portfolio_id, symbol ORDER BY export_date) AS units
    FROM amounts
    UNION ALL
    SELECT portfolio_id, symbol, last_day(month_start), 'close', amount
    FROM amounts JOIN months ON last_day(month_start) >= export_date AND last_day(month_start) < next_date
),
entries AS (
    SELECT portfolio_id, day, kind,
           units * coalesce(arg_max(close, trade_date) FILTER (trade_date <= day), arg_min(close, trade_date)) AS cash
    FROM events JOIN closes USING (symbol) GROUP BY portfolio_id, symbol, day, kind, units
    UNION ALL
    SELECT portfolio_id, trade_date, 'dividend', amount * dividends
    FROM amounts JOIN (SELECT DISTINCT symbol, trade_date, dividends FROM daily_quotes) USING (symbol)
    WHERE isodow(trade_date) <= 5 AND isfinite(dividends) AND dividends > 0
      AND trade_date - 1 >= export_date AND trade_date - 1 < next_date
),
sums AS (
    SELECT portfolio_id, month_start, coalesce(sum(cash) FILTER (kind = 'trade' AND cash > 0), 0) AS purchases,
           coalesce(sum(-cash) FILTER (kind = 'trade' AND cash < 0), 0) AS sales,
           coalesce(sum(cash) FILTER (kind = 'close'), 0) AS closing_value,
           coalesce(sum(cash) FILTER (kind = 'dividend'), 0) AS dividend_cash
    FROM (SELECT DISTINCT portfolio_id, month_start FROM exports JOIN months ON last_day(month_start) >= export_date)
    LEFT JOIN (SELECT *, date_trunc('month', day)::DATE AS month_start FROM entries) USING (portfolio_id, month_start)
    GROUP BY portfolio_id, month_start
),
opened AS (
    SELECT *, lag(closing_value, 1, 0) OVER (PARTITION BY portfolio_id ORDER BY month_start) AS opening_value,
           closing_value - opening_value - purchases + sales AS gain
    FROM sums
)
SELECT portfolio_id, month_start, opening_value, purchases, sales,
       if(abs(gain) < 1e-9 * greatest(abs(closing_value), abs(opening_value), purchases, sales), 0, gain)
           AS market_gain,
       closing_value, dividend_cash
FROM opened"""
