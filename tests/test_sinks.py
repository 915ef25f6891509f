"""Tests for the output table sinks, including recovery from interrupted writes."""

import random
import shutil

import pytest
from pyspark.sql.functions import col, raise_error, when

from lotwise.sinks import keyed_table
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sinks.weekly_table import WeeklyTable
from tests.builders import day
from tests.comparing import collect_sorted_rows

KEYED_SCHEMA = "id BIGINT, value STRING"
WEEKLY_SCHEMA = "week_start DATE, id BIGINT, value STRING"
FIRST, SECOND, THIRD = day(0), day(7), day(14)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), KEYED_SCHEMA, ("id",))


@pytest.fixture
def weekly(spark, tmp_path):
    table = WeeklyTable(
        spark, str(tmp_path / "table"), WEEKLY_SCHEMA, ("week_start", "id")
    )
    table.append(rows(table, [(FIRST, 1, "a"), (FIRST, 2, "b"), (SECOND, 1, "c")]))
    return table


def rows(table, values):
    return table.spark.createDataFrame(values, table.columns).coalesce(1)


def inject_failure(df):
    return df.withColumn(
        "value", when(col("id") == 2, raise_error("stopped")).otherwise(col("value"))
    )


def test_missing_table_reads_as_empty(spark, keyed, tmp_path):
    assert not keyed.exists()
    assert (
        keyed.read().dtypes == [("id", "bigint"), ("value", "string")]
        and keyed.read().isEmpty()
    )
    assert (
        WeeklyTable(spark, str(tmp_path / "none"), WEEKLY_SCHEMA, ("week_start",))
        .read()
        .isEmpty()
    )


def test_upserts_match_dict_model_across_compactions(keyed, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_DELTAS", 2)
    rng, model = random.Random(2), {}
    for step in range(9):
        new_rows = [
            (rng.randrange(6), rng.choice([f"v{step}", None]))
            for _ in range(rng.randrange(5))
        ]
        replaced_keys = rng.sample(range(6), 2)
        keyed.upsert(
            rows(keyed, new_rows),
            replacing=rows(keyed, [(key, "") for key in replaced_keys]),
        )
        model.update(
            {
                key: [row for row in new_rows if row[0] == key]
                for key in [*replaced_keys, *dict(new_rows)]
            }
        )
        assert sorted(map(tuple, keyed.read().collect()), key=str) == sorted(
            sum(model.values(), []), key=str
        )
    assert len(keyed.superseded_folders()) == 8


def test_small_upserts_are_compacted_without_full_rewrite(spark, keyed, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_DELTAS", 2)
    keyed.overwrite(spark.range(20_000).selectExpr("id", "md5(string(id)) AS value"))
    for step in range(5):
        keyed.upsert(
            rows(keyed, [(0, f"v{step}"), (step + 2, "new")]),
            replacing=rows(keyed, [(step + 1, "")]),
        )
        assert len({path.rpartition("/")[0] for path in keyed.read().inputFiles()}) <= 3
    for folder in keyed.superseded_folders():
        assert not folder.endswith("-full")
        shutil.rmtree(folder.removeprefix("file:"))
    assert collect_sorted_rows(keyed.read(col("id") < 7)) == [(0, "v4"), (6, "new")]


def test_interrupted_upsert_leaves_table_unchanged(keyed, tmp_path):
    keyed.overwrite(rows(keyed, [(1, "a"), (2, "b")]))
    snapshot = keyed.read()
    with pytest.raises(Exception, match="stopped"):
        keyed.upsert(inject_failure(rows(keyed, [(1, "x"), (2, "x")])))
    keyed.upsert(rows(keyed, [(1, "files written, but never marked")]))
    max((tmp_path / "table").glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(keyed.read()) == [(1, "a"), (2, "b")]

    keyed.upsert(rows(keyed, [(2, "c")]))
    assert collect_sorted_rows(keyed.read()) == [(1, "a"), (2, "c")]
    assert collect_sorted_rows(snapshot) == [(1, "a"), (2, "b")]


def test_failed_replace_weeks_preserves_partition(weekly):
    replacement = rows(weekly, [(FIRST, 1, "x"), (FIRST, 2, "x")])
    with pytest.raises(Exception, match="stopped"):
        weekly.replace_weeks(inject_failure(replacement), covered=replacement)
    assert collect_sorted_rows(weekly.read(), "value") == [("a",), ("b",), ("c",)]


def test_upsert_rewrites_only_partitions_with_updated_rows(weekly, tmp_path):
    unchanged_files = set(
        (tmp_path / "table" / f"week_start={SECOND}").glob("*.parquet")
    )
    weekly.upsert(
        rows(
            weekly,
            [(FIRST, 1, None), (SECOND, 1, "c"), (SECOND, 2, "d"), (THIRD, 1, "e")],
        )
    )
    expected = [
        (FIRST, 1, None),
        (FIRST, 2, "b"),
        (SECOND, 1, "c"),
        (SECOND, 2, "d"),
        (THIRD, 1, "e"),
    ]
    assert collect_sorted_rows(weekly.read()) == expected
    assert all(path.exists() for path in unchanged_files)


def test_upsert_can_delete_all_rows_in_partition(weekly):
    weekly.upsert(
        rows(weekly, []),
        replacing=rows(weekly, [(SECOND, 1, ""), (FIRST, 2, ""), (THIRD, 9, "")]),
    )
    assert collect_sorted_rows(weekly.read()) == [(FIRST, 1, "a")]


def test_upsert_recovers_from_crash_between_partition_delete_and_commit(
    weekly, tmp_path, monkeypatch
):
    def delete_partition_and_fail(_):
        shutil.rmtree(tmp_path / "table" / f"week_start={FIRST}")
        raise KeyboardInterrupt

    updates = rows(weekly, [(FIRST, 1, "new"), (THIRD, 1, "e")])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(weekly, "_overwrite_weeks", delete_partition_and_fail)
        weekly.upsert(updates)
    weekly.upsert(updates)
    assert collect_sorted_rows(weekly.read()) == [
        (FIRST, 1, "new"),
        (FIRST, 2, "b"),
        (SECOND, 1, "c"),
        (THIRD, 1, "e"),
    ]


def test_orphaned_task_files_are_not_committed(weekly, tmp_path):
    partition = f"week_start={FIRST}"
    shutil.copytree(
        tmp_path / "table" / partition,
        tmp_path / "table" / "_temporary" / "0" / "task_0" / partition,
    )
    weekly.upsert(rows(weekly, [(THIRD, 1, "e")]))
    assert weekly.read().count() == 4
