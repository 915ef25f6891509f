"""A merge-on-read Parquet table with atomic commits, for merges and streaming upserts.

Every write goes to a new numbered folder and is committed once Spark marks it with `_SUCCESS`. A folder holds either
a full snapshot (`-full`) or a delta of the keys replaced since an earlier folder (`-after-<its number>`). Nothing is
modified in place, so a failure leaves either the old or the new version, and an upsert's cost scales with its input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotwise.operators.skew import join_lookup
from lotwise.sinks import files
from lotwise.sinks.table import Table

# Reads merge the deltas with the latest snapshot. Above MAX_DELTAS, the newest deltas are compacted into one, or a
# new snapshot is written if the total delta size has reached COMPACTION_SHARE of the snapshot size.
MAX_DELTAS = 8
COMPACTION_SHARE = 0.25


class KeyedTable(Table):
    """A table that supports upserts by key. Files are sorted by key, so put any date column first in the key."""

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def read(self, keys: Column | None = None) -> DataFrame:
        """Read the current version of the table. Later writes neither invalidate nor change the result.

        `keys` is a predicate on key columns. It is pushed down to every scan, where sorting enables data skipping.
        """
        folders = self._live_folders()
        if not folders:
            return self._empty()
        (snapshot_folder, *delta_folders), keys = folders, (
            lit(True) if keys is None else keys
        )
        snapshot = (
            self.spark.read.schema(self.schema).parquet(snapshot_folder).filter(keys)
        )
        if not delta_folders:
            return snapshot
        changes = self._changes(delta_folders).filter(keys)
        key_columns = list(self.key)
        upserts = (self._latest(changes) if len(delta_folders) > 1 else changes).filter(
            ~col("_removed")
        )
        unchanged = join_lookup(
            snapshot, changes.select(key_columns).distinct(), key_columns, "left_anti"
        )
        return unchanged.select(*self.schema.names).union(
            upserts.select(*self.schema.names)
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows of the latest write, including any earlier writes compacted with it."""
        changes = self._changes(self._live_folders()[-1:])
        return changes.filter(~col("_removed").eqNullSafe(True)).select(
            *self.schema.names
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table contents with `df` by writing a new snapshot."""
        self._write(
            self._conform(df), files.next_folder_number(self.spark, self.path), "full"
        )

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Replace all rows for each key in `df`, and delete keys in `replacing` that are absent from `df`."""
        folders = self._live_folders()
        if not folders:
            self.overwrite(df)
            return
        changes = self._conform(df).withColumn("_removed", lit(False))
        if replacing is not None:
            tombstones = (
                replacing.select(*self.key).distinct().withColumn("_removed", lit(True))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write_delta(changes, after=folders[-1])
        if len(folders) > MAX_DELTAS:
            self._compact()

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer need. The table never deletes them; its owner handles retention."""
        live = self._live_folders()
        return [
            folder
            for folder in self._folders()
            if live and folder < live[-1] and folder not in live
        ]

    def _compact(self) -> None:
        """Merge the newest deltas, stopping at one larger than their combined size to limit write amplification."""
        folders = self._live_folders()
        sizes = [files.get_total_bytes(self.spark, [folder]) for folder in folders]
        if sum(sizes[1:]) >= COMPACTION_SHARE * sizes[0]:
            self.overwrite(self.read())
            return
        start = len(folders) - 2
        while start > 1 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write_delta(
            self._latest(self._changes(folders[start:])).hint("rebalance"),
            after=folders[start - 1],
        )

    def _changes(self, delta_folders: list[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.columns}, _write INT, _removed BOOLEAN"
        ).parquet(*delta_folders)

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("_write").alias("_write")
        )
        return changes.join(latest_versions, [*self.key, "_write"], "left_semi")

    def _folders(self) -> list[str]:
        return files.glob(self.spark, f"{self.path}/[0-9]*")

    def _live_folders(self) -> list[str]:
        """Return the folder chain from the base snapshot to the latest commit, without opening superseded folders."""
        by_version = {
            _parse_folder_number(folder): folder for folder in self._folders()
        }
        committed = (
            folder
            for folder in reversed(by_version.values())
            if files.list_folders_with_marker(self.spark, folder)
        )
        chain = [latest] if (latest := next(committed, None)) else []
        while chain and not chain[0].endswith("-full"):
            chain.insert(0, by_version[chain[0].rpartition("-")[2]])
        return chain

    def _write_delta(self, changes: DataFrame, after: str) -> None:
        version = files.next_folder_number(self.spark, self.path)
        self._write(
            changes.withColumn("_write", lit(version)),
            version,
            f"after-{_parse_folder_number(after)}",
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        files.writer_with_success_marker(df.sortWithinPartitions(*self.key)).parquet(
            f"{self.path}/{version:08d}-{kind}"
        )


def _parse_folder_number(folder: str) -> str:
    return folder.rpartition("/")[2].partition("-")[0]
