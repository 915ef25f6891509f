"""Command-line interface with one subcommand per batch or streaming job, plus `query` and `list`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from lotwise.functions.dates import WINDOW_DAYS
from lotwise.jobs import holdings, market_data, reporting
from lotwise.plans import RUN_DATE
from lotwise.plans.catalog import discover_queries
from lotwise.session import build_session
from lotwise.sources.tables import MissingColumnsError
from lotwise.streaming.closed_weeks import ClosedWeekBars
from lotwise.streaming.feed_health import FeedHealth
from lotwise.streaming.quotes import (
    DividendNotices,
    LatestPrices,
    PortfolioReturns,
    WeeklyBars,
)
from lotwise.streaming.requests import OutdatedRuns, RequestedReports, RunQueue
from lotwise.streaming.uploads import WorkbookPositions

JOBS = {
    "weekly-report": reporting.run_weekly_report,
    "workbook-report": reporting.run_workbook_report,
    "catch-up": reporting.run_catch_up,
    "period-tables": reporting.store_period_tables,
    "store-values": reporting.store_portfolio_values,
    "close-months": reporting.close_months,
    "import-workbooks": holdings.import_workbooks,
    "load-exports": holdings.load_exports,
    "replace-snapshots": holdings.replace_snapshots,
    "update-history": holdings.update_history,
    "store-bars": market_data.store_weekly_bars,
    "refresh-bars": market_data.refresh_bars,
    "merge-feed": market_data.merge_feed,
    "screen-quotes": market_data.screen_quotes,
    "import-panels": market_data.import_price_panels,
    "backfill-bars": market_data.backfill_bars,
}
STREAMS = {
    "stream-bars": WeeklyBars,
    "stream-closed-bars": ClosedWeekBars,
    "stream-prices": LatestPrices,
    "stream-returns": PortfolioReturns,
    "stream-dividends": DividendNotices,
    "stream-health": FeedHealth,
    "stream-workbooks": WorkbookPositions,
    "stream-queue": RunQueue,
    "stream-reports": RequestedReports,
    "stream-outdated": OutdatedRuns,
}

# argparse settings for each supported job parameter.
OPTIONS = {
    "data_dir": {"required": True, "help": "folder of the input tables"},
    "output_dir": {"required": True, "help": "folder of the output tables"},
    "run_date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date of the run, usually a Saturday",
    },
    "sender": {"required": True, "help": "address that the reports come from"},
    "workbook_dir": {
        "help": "folder of <portfolio_id>.xlsx files, to read instead of the uploads table"
    },
    "merged": {
        "action": "store_true",
        "help": "use the results of replace-snapshots and merge-feed, if any",
    },
    "held_only": {
        "action": "store_true",
        "help": "build bars for held symbols only, which suits a small book",
    },
    "start": {"type": date.fromisoformat, "help": "first day of the period to cover"},
    "end": {"type": date.fromisoformat, "help": "last day of the period to cover"},
    "top": {
        "type": int,
        "help": "how many gainers and how many losers to list or to buy",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files_per_batch": {"type": int, "help": "most input files to take into one batch"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    if "spark" in inspect.signature(function).parameters:
        options["spark"] = build_session()
    try:
        function(**options)
    except MissingColumnsError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotwise", description="Weekly portfolio reports and analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, function: Callable, doc_source: object = None
    ) -> argparse.ArgumentParser:
        doc_source = doc_source or function
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(doc_source),
            description=inspect.getdoc(doc_source),
        )
        command.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters:
            if parameter in OPTIONS:
                command.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
        return command

    for name, job in JOBS.items():
        add_command(name, job)
    for name, stream in STREAMS.items():
        add_command(name, stream.run, doc_source=stream)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"run date (where one is needed: {RUN_DATE})",
    )
    query_parser.add_argument("--save-to", help="new folder for the result, as Parquet")
    add_command("list", _list_queries)
    return parser


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    as_of: date | None,
    start: date | None,
    end: date | None,
    top: int | None,
    save_to: str | None,
) -> None:
    """Run a named query, and save its result or show its first rows."""
    query = discover_queries()[name]
    query_params = inspect.signature(query).parameters
    if as_of and "start" in query_params:
        as_of, start, end = (
            None,
            start or as_of - timedelta(WINDOW_DAYS),
            end or as_of - timedelta(1),
        )
    cli_options = {"run_date": as_of, "start": start, "end": end, "top": top}
    options = {
        option: value for option, value in cli_options.items() if value is not None
    }
    if unsupported := [
        option.replace("_", " ") for option in options if option not in query_params
    ]:
        raise SystemExit(f"{name} takes no {' or '.join(unsupported)}")
    if start or end:
        options |= {"start": start, "end": end}
    result = query(spark, data_dir, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)


def _list_queries() -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {_get_docstring_summary(query)}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
