"""DuckDB SQL implementations of the report queries."""

from lotwise.plans.inputs_sql import (
    BARS_CTES,
    RETURN_DESC_WINDOW,
    HOLDINGS,
    INDEX_SYMBOLS,
    LOTS_CTES,
    PORTFOLIO_RETURN,
    RETURNS_CTES,
    RUN_WEEK,
    RETURN_ASC_WINDOW,
    build_bars_ctes,
    finite_or_null,
    format_decimal,
    safe_divide,
    rounded,
    trend,
)

_BENCHMARK_SUMMARY_SELECT = f"""
SELECT portfolio_id, week_start,
       row_number() OVER (PARTITION BY portfolio_id, week_start ORDER BY return_pct DESC NULLS LAST, asset)::INTEGER
           AS rank,
       asset, return_pct, {trend("return_pct")} AS trend
FROM (
    SELECT portfolio_id, week_start, 'CARTEIRA' AS asset, return_pct FROM returns
    UNION ALL
    SELECT portfolio_id, week_start, symbol, move FROM returns JOIN bars USING (week_start)
    WHERE symbol IN {INDEX_SYMBOLS}
)"""

_MOVERS_SELECT = f"""
SELECT portfolio_id, week_start, side, rank::INTEGER AS rank, ticker, asset_type, move AS return_pct,
       {trend("move")} AS trend
FROM (
    SELECT *, 'gainer' AS side, row_number() OVER ({RETURN_DESC_WINDOW}) AS rank FROM holdings WHERE move IS NOT NULL
    UNION ALL
    SELECT *, 'loser', row_number() OVER ({RETURN_ASC_WINDOW}) FROM holdings WHERE move IS NOT NULL
)
WHERE rank <= 3"""

_HOLDINGS_SELECT = f"""
SELECT portfolio_id, week_start, row_number() OVER ({RETURN_DESC_WINDOW})::INTEGER AS rank, ticker, asset_type,
       price AS close, move AS return_pct, {trend("move")} AS trend
FROM holdings"""

_DIVIDENDS_SELECT = f"""
SELECT portfolio_id, week_start, row_number() OVER ({RETURN_DESC_WINDOW})::INTEGER AS rank, ticker, asset_type, dividends,
       {safe_divide("dividends", "price")} * 100 AS dividend_yield_pct
FROM holdings WHERE dividends > 0"""

ENRICH_POSITIONS_SQL = f"""
WITH {LOTS_CTES}
SELECT portfolio_id, week_start, ticker, asset_type, quantity, move AS return_pct, price AS close, dividends
FROM lots"""

BENCHMARK_SUMMARY_SQL = f"WITH {RETURNS_CTES} {_BENCHMARK_SUMMARY_SELECT}"
MOVERS_REPORT_SQL = f"WITH {HOLDINGS} {_MOVERS_SELECT}"
HOLDINGS_REPORT_SQL = f"WITH {HOLDINGS} {_HOLDINGS_SELECT}"
DIVIDENDS_REPORT_SQL = f"WITH {HOLDINGS} {_DIVIDENDS_SELECT}"

MOVERS_BACKTEST_SQL = f"""
WITH {HOLDINGS},
picks AS (
    SELECT portfolio_id, side AS strategy, week_start + 7 AS week_start, ticker || '.SA' AS symbol FROM ({_MOVERS_SELECT})
    UNION
    SELECT portfolio_id, 'all', week_start + 7, ticker || '.SA' FROM holdings WHERE move IS NOT NULL
)
SELECT *, product(1 + return_pct / 100) OVER (PARTITION BY portfolio_id, strategy ORDER BY week_start) AS growth
FROM (
    SELECT portfolio_id, strategy, week_start, count(*) AS picks, count(*) - count(move) AS unpriced,
           if(abs(avg(coalesce(move, 0))) <= 1e-9, 0, avg(coalesce(move, 0))) AS return_pct
    FROM picks LEFT JOIN bars USING (symbol, week_start) WHERE week_start IN (SELECT week_start FROM bars)
    GROUP BY portfolio_id, strategy, week_start
)"""

REPORT_TABLE_ROWS_SQL = f"""
WITH {HOLDINGS},
lines AS (
    SELECT portfolio_id, week_start, 1 AS section, rank, ticker AS label, asset_type,
           {format_decimal("dividends", 10)} AS money, dividend_yield_pct AS pct, 'flat' AS trend
    FROM ({_DIVIDENDS_SELECT})
    UNION ALL
    SELECT portfolio_id, week_start, 2, rank, asset, NULL, NULL, return_pct, trend FROM ({_BENCHMARK_SUMMARY_SELECT})
    UNION ALL
    SELECT portfolio_id, week_start, if(side = 'gainer', 3, 4), rank, ticker, asset_type, NULL, return_pct, trend
    FROM ({_MOVERS_SELECT})
    UNION ALL
    SELECT portfolio_id, week_start, 5, rank, ticker, asset_type, {format_decimal(rounded("close"))}, return_pct, trend
    FROM ({_HOLDINGS_SELECT})
)
SELECT portfolio_id, section, rank, label, asset_type, 'R$ ' || money AS money_text,
       {format_decimal(rounded("pct"))} || '%' AS percent_text,
       CASE trend WHEN 'up' THEN 'green' WHEN 'down' THEN 'red' END AS colour
FROM lines WHERE week_start = {RUN_WEEK}"""

PERIOD_REPORT_TABLES_SQL = f"""
WITH daily_quotes AS (SELECT * FROM main.daily_quotes WHERE trade_date BETWEEN '2024-05-01' AND '2024-05-31'),
{HOLDINGS}
SELECT *, week_start >= '2024-05-01' AND week_start + 4 <= '2024-05-31' AS whole_week
FROM (
    SELECT portfolio_id, week_start, 1 AS section, rank, ticker AS label, asset_type, dividends AS money,
           dividend_yield_pct AS value_pct
    FROM ({_DIVIDENDS_SELECT})
    UNION ALL
    SELECT portfolio_id, week_start, 2, rank, asset, NULL, NULL, return_pct FROM ({_BENCHMARK_SUMMARY_SELECT})
    UNION ALL
    SELECT portfolio_id, week_start, if(side = 'gainer', 3, 4), rank, ticker, asset_type, NULL, return_pct
    FROM ({_MOVERS_SELECT})
    UNION ALL
    SELECT portfolio_id, week_start, 5, rank, ticker, asset_type, close, return_pct FROM ({_HOLDINGS_SELECT})
)"""

HOLDINGS_COLLAPSED_BY_VALUE_SQL = f"""
WITH {LOTS_CTES}
SELECT portfolio_id, week_start, asset_type, min(ticker) AS ticker, move AS return_pct,
       count(DISTINCT ticker) AS tickers, count(DISTINCT price) AS prices
FROM lots GROUP BY portfolio_id, week_start, asset_type, move"""

REQUESTED_RUN_RETURNS_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, portfolio_id, requested_at::DATE AS run_date FROM report_runs),
seen AS (
    SELECT * FROM daily_quotes
    JOIN (SELECT DISTINCT run_date FROM runs) ON trade_date BETWEEN run_date - 5 AND run_date - 1
),
{build_bars_ctes("seen", by="run_date,")},
answers AS (
    SELECT run_id, week_start, portfolio_id, r.run_date, {PORTFOLIO_RETURN} AS return_pct
    FROM runs r
    JOIN (SELECT portfolio_id, ticker, {finite_or_null("quantity")} AS quantity FROM positions) USING (portfolio_id)
    JOIN bars b ON b.symbol = ticker || '.SA' AND b.run_date = r.run_date
    GROUP BY run_id, week_start, portfolio_id, r.run_date
)
SELECT run_id, week_start, portfolio_id, (run_date - 5) || ' a ' || (run_date - 1) AS period, return_pct,
       bvsp.move AS bvsp_pct, dji.move AS dji_pct
FROM answers
LEFT JOIN (SELECT * FROM bars WHERE symbol = '^BVSP') bvsp USING (run_date, week_start)
LEFT JOIN (SELECT * FROM bars WHERE symbol = '^DJI') dji USING (run_date, week_start)"""

UNPRICED_HOLDINGS_SQL = f"""
WITH {BARS_CTES}
SELECT portfolio_id, ticker, lots,
       CASE WHEN ticker || '.SA' IN (SELECT symbol FROM bars_weeks WHERE week_start = {RUN_WEEK})
                THEN 'incomplete_bar'
            WHEN ticker || '.SA' IN (SELECT symbol FROM daily_quotes) THEN 'not_traded'
            WHEN ticker IN (SELECT old_ticker FROM ticker_changes) THEN 'retired'
            WHEN translate(replace(replace(ticker, ' ', ''), chr(160), ''),
                           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') || '.SA'
                 IN (SELECT symbol FROM daily_quotes) THEN 'misspelt'
            ELSE 'unknown' END AS reason
FROM (SELECT portfolio_id, ticker, count(*) AS lots FROM positions WHERE ticker IS NOT NULL GROUP BY ALL)
WHERE ticker || '.SA' NOT IN (SELECT symbol FROM bars WHERE week_start = {RUN_WEEK})"""

UNDELIVERABLE_PORTFOLIOS_SQL = """
SELECT portfolio_id,
       CASE WHEN coalesce(tickers, 0) = 0 THEN 'no_holdings'
            WHEN coalesce(recipient, '') = '' THEN 'no_recipient'
            WHEN length(trim(recipient, ' ')) > 254
              OR NOT regexp_full_match(trim(recipient, ' '), '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+')
                THEN 'bad_address' END AS problem,
       recipient, coalesce(stored, 0) AS lots
FROM (SELECT portfolio_id, count(*) AS stored, count(ticker) AS tickers FROM positions GROUP BY ALL)
FULL JOIN recipients USING (portfolio_id)
WHERE problem IS NOT NULL"""
