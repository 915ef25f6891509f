"""A plain Parquet table with one partition folder per week, readable by any engine."""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, sha2, struct, to_json

from lotwise.operators.calendar import collect_distinct_weeks
from lotwise.sinks import files
from lotwise.sinks.table import Table
from lotwise.workspace import materialize

PARTITION_COLUMN = "week_start"
APPLIED_MARKER = "_APPLIED"


@dataclass
class WeeklyTable(Table):
    """A table partitioned by `week_start`, which must be part of its key.

    With `gather_weeks`, rows are rebalanced so that each partition gets a few large files instead of one per task.
    """

    gather_weeks: bool = True

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self._folders())

    def read(self, weeks: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given weeks without listing the files of other partitions."""
        folders = self._folders(weeks)
        if not folders:
            return self._empty()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .to(self.schema)
        )

    def read_weeks_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the weeks present in `df`."""
        return self.read(collect_distinct_weeks(df)) if self.exists() else self._empty()

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""
        # With the default attempt id, this write would also commit task files left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def replace_weeks(self, df: DataFrame, covered: DataFrame) -> None:
        """Overwrite the partitions for the weeks in `covered` with `df`, and keep all other partitions.

        A week in `covered` that has no rows in `df` is truncated.
        """
        self._finish_rewrites()
        folders = (
            self._folders(collect_distinct_weeks(covered)) if self.exists() else []
        )
        old_files_by_folder = {
            folder: files.glob(self.spark, f"{folder}/*.parquet") for folder in folders
        }
        self._overwrite_weeks(df)
        for folder, old_files in old_files_by_folder.items():
            if old_files and old_files == files.glob(self.spark, f"{folder}/*.parquet"):
                self._clear(folder)

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert `df` by key, and delete keys in `replacing` that are absent from `df`.

        Only partitions in which an existing row changes are rewritten. New rows for other partitions are appended,
        and rows that are already stored cause no write, so the call is idempotent and safe to retry after a failure.
        """
        self._finish_rewrites()
        if not self.exists():
            self.append(self._conform(df))
            return
        df = materialize(self._conform(df))
        key_columns = list(self.key)
        affected_keys = (
            df.select(key_columns)
            if replacing is None
            else df.select(key_columns).union(replacing.select(key_columns))
        )
        existing = self.read_weeks_of(affected_keys)
        matched = existing.join(affected_keys, key_columns, "left_semi")
        changed_weeks = collect_distinct_weeks(
            self._digests(matched).exceptAll(self._digests(df))
        )
        in_changed_week = col(PARTITION_COLUMN).isin(changed_weeks)
        self.append(
            df.filter(~in_changed_week).join(existing, key_columns, "left_anti")
        )
        if changed_weeks:
            merged = existing.join(affected_keys, key_columns, "left_anti").unionByName(
                df
            )
            self._stage_rewrite(merged.filter(in_changed_week), changed_weeks)
            self._finish_rewrites()

    def _folders(self, weeks: Iterable[date] | None = None) -> list[str]:
        """List the existing partition folders, optionally restricted to `weeks`."""
        by_week = {
            folder.rpartition("=")[2]: folder
            for folder in files.glob(self.spark, f"{self.path}/{PARTITION_COLUMN}=*")
        }
        return [
            by_week[week]
            for week in (by_week if weeks is None else map(str, weeks))
            if week in by_week
        ]

    def _digests(self, df: DataFrame) -> DataFrame:
        """Return the key columns and a row hash, so that comparing reports does not shuffle their text."""
        return df.select(*self.key, sha2(to_json(struct(*self.schema.names)), 256))

    def _overwrite_weeks(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._conform(df)
        return (
            df.hint("rebalance", PARTITION_COLUMN) if self.gather_weeks else df
        ).write.partitionBy(PARTITION_COLUMN)

    def _clear(self, folder: str) -> None:
        self._empty().drop(PARTITION_COLUMN).write.mode("overwrite").parquet(folder)

    def _stage_rewrite(self, df: DataFrame, weeks: list[date]) -> None:
        """Stage complete partitions before overwriting them, so that a failure cannot lose rows from earlier runs.

        Readers skip the staging folder because of its leading underscore. Once marked as applied, it is not needed.
        """
        staging_root = f"{self.path}/_rewrites"
        staging_path = (
            f"{staging_root}/{files.next_folder_number(self.spark, staging_root):08d}"
        )
        df.write.parquet(f"{staging_path}/rows")
        for week in weeks:
            files.touch(self.spark, f"{staging_path}/weeks/{week}")
        files.touch(self.spark, f"{staging_path}/{files.SUCCESS_MARKER}")

    def _finish_rewrites(self) -> None:
        """Apply staged partition rewrites, including any that an interrupted run left partially applied."""
        pattern = f"{self.path}/_rewrites/*"
        applied_paths = files.list_folders_with_marker(
            self.spark, pattern, APPLIED_MARKER
        )
        for staging_path in files.list_folders_with_marker(self.spark, pattern):
            if staging_path in applied_paths:
                continue
            staged_rows = self.spark.read.schema(self.schema).parquet(
                f"{staging_path}/rows"
            )
            self._overwrite_weeks(staged_rows)
            markers = files.glob(self.spark, f"{staging_path}/weeks/*")
            weeks = {
                date.fromisoformat(marker.rpartition("/")[2]) for marker in markers
            }
            for folder in self._folders(
                weeks.difference(collect_distinct_weeks(staged_rows))
            ):
                self._clear(folder)
            files.touch(self.spark, f"{staging_path}/{APPLIED_MARKER}")
