"""DuckDB SQL equivalents of the book-level queries. Pairs are found with brute-force self-joins."""

from lotwise.plans.inputs_sql import (
    NORMALIZED_ADDRESS,
    CLOSES_CTES,
    LOTS_CTES,
    PORTFOLIO_RETURN,
    RETURNS_CTES,
    TOTAL_VALUE,
    finite_or_null,
)

_HELD_CTES = """
    held AS (SELECT DISTINCT portfolio_id, ticker FROM positions WHERE ticker IS NOT NULL),
    baskets AS (SELECT portfolio_id, count(*) AS size FROM held GROUP BY ALL),
    popularity AS (SELECT ticker, count(*) AS holders FROM held GROUP BY ALL)"""

TICKER_EXPOSURE_SQL = f"""
WITH {CLOSES_CTES},
amounts AS (
    SELECT ticker, portfolio_id, count(*) AS lots, coalesce(sum({finite_or_null("quantity")}), 0) AS amount
    FROM positions WHERE ticker IS NOT NULL GROUP BY ticker, portfolio_id
)
SELECT ticker, sum(lots)::BIGINT AS lots, count(*) AS holders, sum(amount) AS quantity,
       sum(amount) * price AS market_value,
       first(portfolio_id ORDER BY round(amount, 6) DESC, portfolio_id) AS top_portfolio_id,
       first(amount ORDER BY round(amount, 6) DESC, portfolio_id) AS top_quantity
FROM amounts LEFT JOIN prices ON symbol = ticker || '.SA' GROUP BY ticker, price"""

MARKET_MOVERS_SQL = f"""
WITH {LOTS_CTES},
moves AS (
    SELECT week_start, asset_type, ticker, move, count(DISTINCT portfolio_id) AS holders
    FROM lots WHERE move IS NOT NULL GROUP BY ALL
)
SELECT week_start, asset_type, side, rank::INTEGER AS rank, ticker, move AS return_pct, holders
FROM (
    SELECT *, 'gainer' AS side,
           row_number() OVER (PARTITION BY week_start, asset_type ORDER BY move DESC, ticker) AS rank FROM moves
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY week_start, asset_type ORDER BY move, ticker DESC) FROM moves
)
WHERE rank <= 3"""

BROKER_ASSET_TOTALS_SQL = f"""
WITH {LOTS_CTES}
SELECT week_start, ['broker_type', 'broker', 'type', 'all'][grouping(broker, asset_type) + 1] AS level, broker,
       asset_type, count(*) AS lots, count(DISTINCT portfolio_id) AS portfolios, {TOTAL_VALUE} AS total_value,
       {PORTFOLIO_RETURN} AS return_pct
FROM lots GROUP BY week_start, CUBE (broker, asset_type)"""

RECIPIENT_DIGEST_SQL = f"""
WITH {RETURNS_CTES}
SELECT {NORMALIZED_ADDRESS} AS address, week_start, count(DISTINCT portfolio_id) AS portfolios, {TOTAL_VALUE} AS total_value,
       {PORTFOLIO_RETURN} AS return_pct, max(r.return_pct) AS best_pct, min(r.return_pct) AS worst_pct
FROM lots JOIN returns r USING (portfolio_id, week_start) JOIN recipients USING (portfolio_id)
WHERE address <> '' GROUP BY address, week_start"""

APPROX_POPULAR_TICKERS_SQL = """
SELECT ticker, count(*) AS lots, (SELECT count(ticker) FROM positions) AS total_lots
FROM positions WHERE ticker IS NOT NULL
GROUP BY ticker HAVING count(*) >= 0.0015::DOUBLE * (SELECT count(ticker) FROM positions)"""

CO_HELD_TICKERS_SQL = f"""
WITH {_HELD_CTES},
known AS (SELECT * FROM held JOIN popularity USING (ticker))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS together, a.holders AS holders_a,
       b.holders AS holders_b, count(*) * (SELECT count(*) FROM baskets) / (a.holders * b.holders) AS lift
FROM known a JOIN known b USING (portfolio_id) WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.holders, b.holders HAVING count(*) >= 5"""

FREQUENT_TICKER_SETS_SQL = f"""
WITH RECURSIVE {_HELD_CTES},
occurrences AS (
    SELECT portfolio_id, [ticker] AS tickers FROM held
    UNION ALL
    SELECT portfolio_id, list_append(tickers, ticker)
    FROM occurrences JOIN held USING (portfolio_id) WHERE ticker > tickers[-1]
    QUALIFY count(*) OVER (PARTITION BY tickers, ticker) >= (SELECT greatest(20, count(*) / 500) FROM baskets)
)
SELECT tickers, len(tickers)::INTEGER AS size, count(*) AS portfolios,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM occurrences WHERE len(tickers) >= 2 GROUP BY tickers"""

DUPLICATE_PORTFOLIOS_SQL = f"""
SELECT portfolio_id, min(portfolio_id) OVER alike AS first_portfolio_id, count(*) OVER alike AS copies, len(bag) AS lots
FROM (
    SELECT portfolio_id, list_sort(list(struct_pack(ticker, asset_type, units := {finite_or_null("quantity")} + 0.0))) AS bag
    FROM positions WHERE ticker IS NOT NULL GROUP BY portfolio_id
)
WINDOW alike AS (PARTITION BY bag)
QUALIFY copies > 1"""

SIMILAR_PORTFOLIOS_SQL = f"""
WITH {_HELD_CTES},
members AS (SELECT * FROM held JOIN baskets USING (portfolio_id) WHERE size >= 5)
SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (ticker) WHERE a.portfolio_id < b.portfolio_id
GROUP BY a.portfolio_id, b.portfolio_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

LINKED_PORTFOLIO_GROUPS_SQL = f"""
WITH RECURSIVE shares AS (
    SELECT portfolio_id, [broker, account_no] AS tie FROM positions WHERE broker IS NOT NULL AND account_no IS NOT NULL
    UNION SELECT portfolio_id, [{NORMALIZED_ADDRESS}] FROM recipients WHERE {NORMALIZED_ADDRESS} <> ''
),
links AS (SELECT DISTINCT a.portfolio_id AS here, b.portfolio_id AS there FROM shares a JOIN shares b USING (tie)),
everyone AS (SELECT portfolio_id FROM positions UNION SELECT portfolio_id FROM recipients),
reach AS (
    SELECT portfolio_id, portfolio_id AS reached FROM everyone
    UNION SELECT portfolio_id, there FROM reach JOIN links ON here = reached
)
SELECT portfolio_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY portfolio_id"""
