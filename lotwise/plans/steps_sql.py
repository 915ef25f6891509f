"""DuckDB SQL implementations of the individual weekly report steps."""

from lotwise.plans.inputs_sql import (
    BARS_CTES,
    RETURN_DESC_WINDOW,
    HOLDINGS,
    INDEX_SYMBOLS,
    LOTS_CTES,
    PANELS_CTES,
    RETURNS_CTES,
    RUN_WEEK,
    TICKER_FROM_SYMBOL,
    RETURN_ASC_WINDOW,
    finite_or_null,
    format_decimal,
    safe_divide,
    rounded,
    trend,
)
from lotwise.plans.reports_sql import BENCHMARK_SUMMARY_SQL
from lotwise.plans.valuation_sql import POSITION_WEIGHTS_SQL

_BAR_SELECT = f"WITH {BARS_CTES} SELECT symbol, week_start"
_HOLDING_SELECT = f"WITH {HOLDINGS} SELECT portfolio_id, week_start, ticker, asset_type"
_LOT_COLUMNS = "portfolio_id, week_start, ticker, asset_type, quantity"

TAG_ASSET_TYPE_SQL = (
    "SELECT portfolio_id, export_date, sheet AS asset_type, row_no FROM sheet_rows"
)
PROJECT_COLUMNS_SQL = """
SELECT portfolio_id, export_date, sheet, row_no, cells['Código de Negociação'] AS ticker,
       cells['Quantidade'] AS quantity, cells['Instituição'] AS broker, cells['Conta'] AS account_no
FROM sheet_rows"""
HELD_TICKERS_SQL = "SELECT portfolio_id, ticker FROM positions WHERE ticker IS NOT NULL"
TO_SYMBOL_SQL = f"SELECT *, ticker || '.SA' AS symbol FROM ({HELD_TICKERS_SQL})"
TO_TICKER_SQL = (
    f"SELECT DISTINCT symbol, {TICKER_FROM_SYMBOL} AS ticker FROM daily_quotes"
)
REPORT_WINDOW_SQL = """
SELECT DISTINCT run_id, requested_at::DATE - 5 AS period_start, requested_at::DATE - 1 AS period_end FROM report_runs"""

SCAN_QUOTES_SQL = f"""
SELECT symbol, trade_date, {finite_or_null("open")} AS open, {finite_or_null("close")} AS close,
       {finite_or_null("adj_close")} AS adj_close, {finite_or_null("dividends")} AS dividends
FROM daily_quotes WHERE symbol IN (SELECT ticker || '.SA' FROM positions)"""
SCAN_BENCHMARK_QUOTES_SQL = f"""
SELECT symbol, trade_date, open, close, adj_close FROM daily_quotes WHERE symbol IN {INDEX_SYMBOLS}"""
UNPIVOT_QUOTES_SQL = f"WITH {PANELS_CTES} SELECT * FROM panel_cells"
WEEKLY_DIVIDENDS_SQL = f"{_BAR_SELECT}, paid AS dividends FROM bars_weeks"
ADJUST_PRICES_SQL = f"{_BAR_SELECT}, base AS open, price AS close FROM bars_weeks"
DROP_INCOMPLETE_BARS_SQL = f"{_BAR_SELECT}, base AS open, price AS close FROM bars"
WEEKLY_RETURN_SQL = (
    f"{_BAR_SELECT}, base AS open, price AS close, move AS return_pct FROM bars"
)
CLASSIFY_RETURN_SQL = (
    f"{_BAR_SELECT}, move AS return_pct, {trend('move')} AS trend FROM bars"
)
DIVIDEND_PAYERS_SQL = (
    f"{_BAR_SELECT}, price AS close, dividends FROM bars WHERE dividends > 0"
)
DIVIDEND_YIELD_SQL = f"SELECT *, {safe_divide('dividends', 'close')} * 100 AS dividend_yield_pct FROM ({DIVIDEND_PAYERS_SQL})"

JOIN_RETURNS_SQL = (
    f"WITH {LOTS_CTES} SELECT {_LOT_COLUMNS}, move AS return_pct FROM lots"
)
JOIN_CLOSE_SQL = f"WITH {LOTS_CTES} SELECT {_LOT_COLUMNS}, move AS return_pct, price AS close FROM lots"
JOIN_DIVIDENDS_SQL = (
    f"WITH {LOTS_CTES} SELECT {_LOT_COLUMNS}, move AS return_pct, dividends FROM lots"
)
POSITION_VALUE_SQL = (
    f"SELECT {_LOT_COLUMNS}, market_value FROM ({POSITION_WEIGHTS_SQL})"
)
POSITION_WEIGHT_SQL = f"SELECT {_LOT_COLUMNS}, weight FROM ({POSITION_WEIGHTS_SQL})"
WEIGHTED_CONTRIBUTION_SQL = (
    f"SELECT {_LOT_COLUMNS}, contribution_pct FROM ({POSITION_WEIGHTS_SQL})"
)
PORTFOLIO_VALUE_SQL = (
    f"WITH {RETURNS_CTES} SELECT portfolio_id, week_start, total_value FROM returns"
)
PORTFOLIO_RETURN_SQL = (
    f"WITH {RETURNS_CTES} SELECT portfolio_id, week_start, return_pct FROM returns"
)
APPEND_PORTFOLIO_ROW_SQL = (
    f"SELECT portfolio_id, week_start, asset, return_pct FROM ({BENCHMARK_SUMMARY_SQL})"
)

DISTINCT_HOLDINGS_SQL = (
    f"{_HOLDING_SELECT}, price AS close, move AS return_pct FROM holdings"
)
DISTINCT_DIVIDENDS_SQL = f"{_HOLDING_SELECT}, price AS close, dividends FROM holdings"
RANK_BY_RETURN_SQL = f"{_HOLDING_SELECT}, move AS return_pct, row_number() OVER ({RETURN_DESC_WINDOW})::INTEGER AS rank FROM holdings"
TOP_GAINERS_SQL = f"{RANK_BY_RETURN_SQL} WHERE move IS NOT NULL QUALIFY rank <= 3"
TOP_LOSERS_SQL = f"""
{_HOLDING_SELECT}, move AS return_pct, row_number() OVER ({RETURN_ASC_WINDOW})::INTEGER AS rank FROM holdings
WHERE move IS NOT NULL QUALIFY rank <= 3"""

ROUND_DISPLAY_SQL = f"{_BAR_SELECT}, {rounded('price')} AS close, {rounded('move')} AS return_pct FROM bars"
FORMAT_PERCENT_SQL = (
    f"{_BAR_SELECT}, {format_decimal(rounded('move'))} || '%' AS return_text FROM bars"
)
FORMAT_MONEY_SQL = f"""
{_BAR_SELECT}, 'R$ ' || {format_decimal(rounded("price"))} AS close_text, 'R$ ' || {format_decimal("dividends", 10)} AS dividends_text
FROM bars"""
FORMAT_PERIOD_SQL = f"SELECT run_id, period_start || ' a ' || period_end AS period FROM ({REPORT_WINDOW_SQL})"
WRITE_OUTBOX_SQL = f"""
WITH {RETURNS_CTES}
SELECT portfolio_id, week_start, 'relatorios@carteira.example' AS sender, recipient,
       'Rentabilidade da carteira na semana' AS subject, 'text/html' AS content_type
FROM returns JOIN recipients USING (portfolio_id) WHERE week_start = {RUN_WEEK} AND recipient <> ''"""
