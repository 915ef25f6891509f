"""Input table definitions. Each table is a Parquet file or folder named `<table>.parquet` in the data folder."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


@dataclass(frozen=True)
class InputTable:
    """An input table's name and schema. `optional` columns are read and validated only when requested."""

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    def schema(self, *also: str) -> str:
        """Return the DDL for the required columns and the optional columns named in `also`."""
        return ", ".join(
            f"{column} {self.columns[column]}" for column in self._needed(also)
        )

    def read(self, spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
        """Read the table with its declared schema."""
        self._check(spark, data_dir, also)
        return (
            spark.read.schema(self.schema(*also))
            .parquet(self._path(data_dir))
            .select(*self._needed(also))
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files as a stream, oldest first. The folder may initially be empty."""
        self._check(spark, data_dir, (), may_be_empty=True)
        reader = spark.readStream.schema(self.schema())
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a plain path to a single file, but accepts a glob matching a file or a folder.
        return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet").select(
            *self._needed(())
        )

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def _needed(self, also: tuple[str, ...]) -> list[str]:
        return [
            column
            for column in self.columns
            if column not in self.optional or column in also
        ]

    def _check(
        self,
        spark: SparkSession,
        data_dir: str,
        also: tuple[str, ...],
        may_be_empty: bool = False,
    ) -> None:
        """Fail fast on missing columns, which Spark would otherwise silently fill with nulls."""
        path = self._path(data_dir)
        try:
            actual_columns = {
                column.lower() for column in spark.read.parquet(path).columns
            }
        except AnalysisException as error:
            if may_be_empty and error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        missing_columns = [
            column for column in self._needed(also) if column not in actual_columns
        ]
        if missing_columns:
            raise MissingColumnsError(
                f"Table {self.name} at {path} has no column {', '.join(missing_columns)}"
            )


QUOTE_MEASURES = {
    "open": "DOUBLE",
    "high": "DOUBLE",
    "low": "DOUBLE",
    "close": "DOUBLE",
    "adj_close": "DOUBLE",
    "volume": "BIGINT",
    "dividends": "DOUBLE",
}
RANGE_AND_VOLUME = ("high", "low", "volume")

POSITIONS = InputTable(
    "positions",
    {
        "portfolio_id": "BIGINT",
        "ticker": "STRING",
        "asset_type": "STRING",
        "quantity": "DOUBLE",
        "broker": "STRING",
        "account_no": "STRING",
    },
    optional=("broker", "account_no"),
)
DAILY_QUOTES = InputTable(
    "daily_quotes",
    {"symbol": "STRING", "trade_date": "DATE", **QUOTE_MEASURES},
    optional=RANGE_AND_VOLUME,
)
QUOTE_FEED = InputTable(
    "quote_feed",
    {"message_id": "BIGINT", "received_at": "TIMESTAMP_NTZ", **DAILY_QUOTES.columns},
    optional=RANGE_AND_VOLUME,
)
SHEET_ROWS = InputTable(
    "sheet_rows",
    {
        "path": "STRING",
        "sheet": "STRING",
        "row_no": "INT",
        "cells": "MAP<STRING, STRING>",
        "portfolio_id": "BIGINT",
        "export_date": "DATE",
    },
    optional=("path",),
)
WORKBOOKS = InputTable(
    "workbooks",
    {
        "upload_id": "BIGINT",
        "portfolio_id": "BIGINT",
        "uploaded_at": "TIMESTAMP_NTZ",
        "file_name": "STRING",
        "content": "BINARY",
    },
)
PRICE_PANELS = InputTable(
    "price_panels",
    {
        "download_id": "BIGINT",
        "portfolio_id": "BIGINT",
        "fetched_at": "TIMESTAMP_NTZ",
        "body": "STRING",
    },
    optional=("fetched_at",),
)
RECIPIENTS = InputTable(
    "recipients",
    {"portfolio_id": "BIGINT", "recipient": "STRING", "last_sent_week": "DATE"},
    optional=("last_sent_week",),
)
REPORT_RUNS = InputTable(
    "report_runs",
    {
        "run_id": "BIGINT",
        "portfolio_id": "BIGINT",
        "requested_at": "TIMESTAMP_NTZ",
        "sender": "STRING",
    },
)
TICKER_CHANGES = InputTable(
    "ticker_changes",
    {"old_ticker": "STRING", "new_ticker": "STRING", "effective_date": "DATE"},
)
