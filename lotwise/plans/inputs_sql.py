"""Common table expressions for the DuckDB statements of the queries.

They follow the definitions as plainly as SQL allows, lot by lot and without any of the library's shortcuts, so
that the two can check each other.
"""


def finite_or_null(value: str) -> str:
    """The value, or null if it is NaN or infinite."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def safe_divide(dividend: str, divisor: str) -> str:
    """The quotient, or null if it is undefined."""
    return finite_or_null(f"({dividend}) / nullif({divisor}, 0)")


def trend(value: str) -> str:
    """`up`, `down` or `flat`."""
    return (
        f"CASE WHEN {value} > 0 THEN 'up' WHEN {value} < 0 THEN 'down' ELSE 'flat' END"
    )


def rounded(value: str) -> str:
    """The value at the two decimals that a report shows."""
    return f"(round_even({value} * 100, 0) / 100 + 0.0)"


def format_decimal(value: str, decimals: int = 2) -> str:
    """The value without trailing zeros, but with one decimal at least."""
    return rf"regexp_replace(({value})::DECIMAL(38, {decimals})::VARCHAR, '([.][0-9]+?)0*$', '\1')"


def escape_html(text: str) -> str:
    """The text as it stands inside an HTML element."""
    for character, entity in [
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
        ("\r", "&#13;"),
    ]:
        text = f"replace({text}, chr({ord(character)}), '{entity}')"
    return text


def build_bars_ctes(quotes: str, name: str = "bars", by: str = "") -> str:
    """`<name>_weeks`, with incomplete weeks, and `<name>` from a relation of quotes."""
    return f"""
    {name}_weeks AS (
        SELECT symbol, {by} date_trunc('week', trade_date)::DATE AS week_start,
               {finite_or_null("last(adj_close ORDER BY trade_date)")} AS price,
               {finite_or_null("first(open ORDER BY trade_date)")} AS first_open,
               {finite_or_null("last(close ORDER BY trade_date)")} AS last_close,
               {finite_or_null("first_open / nullif(last_close, 0) * price")} AS base,
               coalesce(sum({finite_or_null("dividends")} ORDER BY trade_date), 0) AS paid,
               count(*)::INTEGER AS days
        FROM (SELECT DISTINCT symbol, {by} trade_date, open, close, adj_close, dividends FROM {quotes})
        WHERE isodow(trade_date) <= 5
        GROUP BY symbol, {by} week_start
    ),
    {name} AS (
        SELECT symbol, {by} week_start, base, price, paid AS dividends, days,
               {finite_or_null("(price - base) / nullif(base, 0) * 100")} AS move
        FROM {name}_weeks
        WHERE base IS NOT NULL
    )"""


def build_latest_messages_cte(messages: str) -> str:
    """`winners`: the latest message for each quote."""
    return f"""
    winners AS (
        SELECT * FROM {messages}
        WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, message_id DESC) = 1
    )"""


def build_lots_cte(bars: str, name: str = "lots") -> str:
    """`<name>`: every lot with every bar of its symbol."""
    return f"""
    {name} AS (
        SELECT p.* REPLACE ({finite_or_null("quantity")} AS quantity), b.*
        FROM positions p JOIN {bars} b ON b.symbol = p.ticker || '.SA'
    )"""


RUN_WEEK = "DATE '2024-06-24'"
INDEX_SYMBOLS = "('^BVSP', '^DJI')"
TICKER_FROM_SYMBOL = "regexp_replace(symbol, '[.]SA$', '')"
NORMALIZED_ADDRESS = "translate(trim(recipient, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TOTAL_VALUE = "coalesce(sum(quantity * price), 0)"
PORTFOLIO_RETURN = f"coalesce({safe_divide('sum(move * quantity * price)', 'sum(quantity * price)')}, 0)"

BARS_CTES = build_bars_ctes("daily_quotes")
LOTS_CTES = f"{BARS_CTES}, {build_lots_cte('bars')}"

RETURNS_CTES = f"""{LOTS_CTES},
    returns AS (
        SELECT portfolio_id, week_start, count(*) AS priced_lots, {TOTAL_VALUE} AS total_value,
               {PORTFOLIO_RETURN} AS return_pct
        FROM lots GROUP BY portfolio_id, week_start
    )"""

HOLDINGS = f"""{RETURNS_CTES},
    holdings AS (SELECT DISTINCT portfolio_id, week_start, ticker, asset_type, price, move, dividends FROM lots)"""

RETURN_DESC_WINDOW = "PARTITION BY portfolio_id, week_start ORDER BY move DESC NULLS LAST, ticker, asset_type"
RETURN_ASC_WINDOW = (
    "PARTITION BY portfolio_id, week_start ORDER BY move, ticker DESC, asset_type DESC"
)

LATEST_MESSAGES_CTE = build_latest_messages_cte("quote_feed")

CORRECTED_QUOTES_CTES = f"""{LATEST_MESSAGES_CTE},
    corrected AS (
        SELECT * FROM daily_quotes ANTI JOIN winners USING (symbol, trade_date)
        UNION ALL BY NAME SELECT * FROM winners
    )"""

CLOSES_CTES = """
    closes AS (
        SELECT DISTINCT symbol, trade_date, close, adj_close, dividends FROM daily_quotes
        WHERE isodow(trade_date) <= 5 AND isfinite(close) AND close > 0
    ),
    prices AS (SELECT symbol, arg_max(close, trade_date) AS price FROM closes GROUP BY symbol)"""

TRADING_DAYS_CTE = """
    trading_days AS (SELECT DISTINCT trade_date FROM daily_quotes WHERE symbol = '^BVSP' AND isodow(trade_date) <= 5)"""

DAILY_RETURNS_CTES = """
    priced_days AS (
        SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
        FROM (SELECT DISTINCT symbol, trade_date, adj_close FROM daily_quotes)
        WHERE isodow(trade_date) <= 5 AND isfinite(adj_close) AND adj_close > 0
    ),
    daily_returns AS (SELECT symbol, trade_date, daily_return FROM priced_days WHERE daily_return IS NOT NULL)"""

EXPORTS_CTES = """
    export_rows AS (SELECT DISTINCT ON (portfolio_id, export_date, sheet, row_no) * FROM sheet_rows),
    export_lots AS (
        SELECT *, cells['Código de Negociação'] AS ticker,
               CASE WHEN regexp_full_match(trim(cells['Quantidade'], ' '), '-?[0-9]+([.][0-9]+)?')
                    THEN try_cast(cells['Quantidade'] AS DOUBLE) END AS quantity
        FROM export_rows
    ),
    exports AS (
        SELECT *, lag(export_date) OVER in_order AS previous_date, lead(export_date) OVER in_order AS next_date
        FROM (SELECT DISTINCT portfolio_id, export_date FROM sheet_rows)
        WINDOW in_order AS (PARTITION BY portfolio_id ORDER BY export_date)
    )"""

PANELS_CTES = rf"""
    panel_text AS (
        SELECT download_id, portfolio_id,
               list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
        FROM price_panels
    ),
    panel_lines AS (
        SELECT download_id, portfolio_id, line_no, string_split(line, ',') AS cells,
               CASE WHEN line_no > 2 AND regexp_full_match(cells[1], '\d\d\d\d-\d\d-\d\d')
                    THEN try_cast(cells[1] AS DATE) END AS week_start
        FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM panel_text)
    ),
    panel_grid AS (
        SELECT * EXCLUDE (cells), unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no FROM panel_lines
    ),
    panel_columns AS (
        SELECT download_id, col_no, f.cell AS field, s.cell AS symbol
        FROM panel_grid f JOIN panel_grid s USING (download_id, col_no)
        WHERE f.line_no = 1 AND s.line_no = 2 AND col_no > 1
    ),
    accepted AS (
        SELECT download_id FROM panel_lines GROUP BY download_id
        HAVING count(DISTINCT len(cells)) = 1 AND count(DISTINCT week_start) = count(*) - 2
        EXCEPT SELECT download_id FROM panel_columns GROUP BY download_id, field, symbol HAVING count(*) > 1
    ),
    panel_cells AS (
        SELECT download_id, portfolio_id, week_start, symbol, field, {finite_or_null("try_cast(cell AS DOUBLE)")} AS value
        FROM panel_grid JOIN accepted USING (download_id) JOIN panel_columns USING (download_id, col_no)
        WHERE line_no > 2
    ),
    panel_bars AS (
        SELECT download_id, portfolio_id, week_start, symbol,
               max(value) FILTER (field = 'Open') AS base, max(value) FILTER (field = 'Close') AS price,
               max(value) FILTER (field = 'Dividends') AS dividends, (price - base) / nullif(base, 0) * 100 AS move
        FROM panel_cells GROUP BY download_id, portfolio_id, week_start, symbol
    )"""
