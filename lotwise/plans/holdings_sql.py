"""DuckDB SQL equivalents of the holdings queries."""

from lotwise.plans.inputs_sql import EXPORTS_CTES, escape_html, finite_or_null

_AMOUNTS_CTES = f"""{EXPORTS_CTES},
    amounts AS (
        SELECT portfolio_id, export_date, previous_date, next_date, ticker,
               coalesce(round(sum(quantity), 6), 0) AS amount
        FROM exports
        JOIN (SELECT DISTINCT portfolio_id, ticker FROM export_lots WHERE ticker IS NOT NULL) USING (portfolio_id)
        LEFT JOIN export_lots USING (portfolio_id, export_date, ticker)
        GROUP BY ALL
    ),
    steps AS (
        SELECT *, lag(amount) OVER (PARTITION BY portfolio_id, ticker ORDER BY export_date) AS earlier FROM amounts
    )"""

LOAD_POSITIONS_SQL = f"""
WITH {EXPORTS_CTES}
SELECT portfolio_id, export_date, sheet AS asset_type, row_no, ticker, quantity,
       cells['Instituição'] AS broker, cells['Conta'] AS account_no,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN quantity IS NULL THEN 'no_quantity' ELSE 'ok' END AS status
FROM export_lots"""

SHEET_HEADER_PROFILE_SQL = f"""
WITH {EXPORTS_CTES},
entries AS (SELECT *, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS cell FROM export_rows)
SELECT sheet, header, count(DISTINCT (portfolio_id, export_date)) AS exports, count(cell) AS filled_cells,
       count(*) FILTER (regexp_full_match(trim(cell, ' '), '-?[0-9]+([.][0-9]+)?')) AS numeric_cells,
       max(length(cell))::INTEGER AS max_length, count(cell) / any_value(sheet_size) AS fill_rate
FROM entries JOIN (SELECT sheet, count(*) AS sheet_size FROM export_rows GROUP BY sheet) USING (sheet)
GROUP BY sheet, header"""

REPLACE_PORTFOLIO_SNAPSHOTS_SQL = f"""
WITH {EXPORTS_CTES}
SELECT portfolio_id, ticker, sheet AS asset_type, quantity, export_date
FROM export_lots JOIN exports USING (portfolio_id, export_date) WHERE next_date IS NULL
UNION ALL
SELECT portfolio_id, ticker, asset_type, {finite_or_null("quantity")}, NULL
FROM positions ANTI JOIN exports USING (portfolio_id)"""

HOLDINGS_CHANGES_SQL = f"""
WITH {_AMOUNTS_CTES}
SELECT portfolio_id, export_date, ticker, previous_date, earlier AS old_quantity, amount AS new_quantity,
       CASE WHEN earlier = 0 THEN 'opened' WHEN amount = 0 THEN 'closed'
            WHEN amount > earlier THEN 'increased' ELSE 'reduced' END AS change_type
FROM steps WHERE earlier <> amount"""

HOLDINGS_HISTORY_SQL = f"""
WITH {_AMOUNTS_CTES}
SELECT portfolio_id, ticker, min(export_date) AS valid_from, last(next_date ORDER BY export_date) AS valid_to,
       amount AS quantity, count(*) AS exports
FROM (
    SELECT *, count(*) FILTER (earlier <> amount) OVER (PARTITION BY portfolio_id, ticker ORDER BY export_date) AS run
    FROM steps
)
WHERE amount <> 0 GROUP BY portfolio_id, ticker, amount, run"""

RESOLVE_TICKER_CHANGES_SQL = """
WITH RECURSIVE notices AS (
    SELECT old_ticker, first(new_ticker ORDER BY effective_date DESC, new_ticker DESC NULLS LAST) AS successor
    FROM ticker_changes GROUP BY old_ticker
),
walk AS (
    SELECT old_ticker, successor AS reached, [old_ticker] AS visited FROM notices
    UNION ALL
    SELECT w.old_ticker, n.successor, list_append(visited, reached)
    FROM walk w JOIN notices n ON n.old_ticker = w.reached WHERE NOT list_contains(visited, reached)
),
ends AS (
    SELECT *, coalesce(list_contains(visited, reached), false) AS loops FROM walk
    QUALIFY row_number() OVER (PARTITION BY old_ticker ORDER BY len(visited) DESC) = 1
)
SELECT old_ticker, CASE WHEN loops THEN 'cycle' WHEN reached IS NULL THEN 'delisted' ELSE 'renamed' END AS status,
       CASE WHEN NOT loops THEN reached END AS final_ticker,
       CASE WHEN NOT loops THEN len(visited)::INTEGER END AS hops,
       (SELECT count(*) FROM positions WHERE ticker = old_ticker) AS lots
FROM ends"""

TICKER_REPAIRS_SQL = rf"""
WITH quoted AS (SELECT DISTINCT symbol FROM daily_quotes),
unknown AS (
    SELECT ticker, count(*) AS lots, count(DISTINCT portfolio_id) AS portfolios,
           translate(ticker, 'abcdefghijklmnopqrstuvwxyz ' || chr(160), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied,
           regexp_replace(tidied, '[.]SA$', '') AS spelling, regexp_replace(spelling, '([0-9])F$', '\1') AS odd_lot
    FROM positions WHERE ticker || '.SA' NOT IN (FROM quoted) GROUP BY ticker
)
SELECT ticker,
       CASE WHEN spelling || '.SA' IN (FROM quoted) THEN spelling WHEN odd_lot || '.SA' IN (FROM quoted) THEN odd_lot
            WHEN final_ticker || '.SA' IN (FROM quoted) THEN final_ticker END AS quoted_ticker,
       CASE WHEN spelling || '.SA' IN (FROM quoted) THEN 'spelling'
            WHEN odd_lot || '.SA' IN (FROM quoted) THEN 'odd_lot' ELSE 'renamed' END AS repair,
       unknown.lots, portfolios
FROM unknown LEFT JOIN ({RESOLVE_TICKER_CHANGES_SQL}) ON old_ticker = odd_lot
WHERE quoted_ticker IS NOT NULL"""

STALE_POSITIONS_SQL = f"""
WITH {EXPORTS_CTES},
latest AS (SELECT portfolio_id, export_date FROM exports WHERE next_date IS NULL),
kept AS (
    SELECT portfolio_id, export_date, ticker, sum({finite_or_null("quantity")}) AS amount
    FROM positions JOIN latest USING (portfolio_id) GROUP BY ALL
),
sent AS (
    SELECT portfolio_id, export_date, ticker, sum(quantity) AS amount
    FROM export_lots JOIN latest USING (portfolio_id, export_date) GROUP BY ALL
)
SELECT portfolio_id, export_date, ticker, round(coalesce(kept.amount, 0), 6) AS stored_quantity,
       round(coalesce(sent.amount, 0), 6) AS exported_quantity
FROM kept FULL JOIN sent USING (portfolio_id, export_date, ticker)
WHERE ticker IS NOT NULL AND stored_quantity <> exported_quantity"""

RENDER_EXPORT_SHEETS_SQL = f"""
WITH {EXPORTS_CTES},
sheets AS (
    SELECT portfolio_id, export_date, sheet, list_sort(list_distinct(flatten(list(map_keys(cells))))) AS headers
    FROM export_rows GROUP BY ALL
),
marked AS (
    SELECT *, list_transform(headers, lambda name: '<th>' || {escape_html("name")} || '</th>') AS header_cells,
           list_transform(headers, lambda name: concat('<td>', {escape_html("cells[name]")}, '</td>')) AS row_cells
    FROM export_rows JOIN sheets USING (portfolio_id, export_date, sheet)
)
SELECT portfolio_id, export_date, sheet, headers, count(*) AS table_rows,
       concat('<h1>', {escape_html("sheet")}, '</h1>\n<table><thead><tr>', array_to_string(header_cells, ''),
              '</tr></thead><tbody>\n',
              string_agg(concat('<tr>', array_to_string(row_cells, ''), '</tr>\n'), '' ORDER BY row_no),
              '</tbody></table>\n') AS html
FROM marked GROUP BY portfolio_id, export_date, sheet, headers, header_cells"""
