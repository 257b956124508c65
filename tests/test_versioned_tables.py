"""Versioned tables: whole changes or none, earlier versions, repeated batches and merged files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.session import discard, materialize
from crosstally.sinks.versions import VersionedTable

SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("n", T.LongType()), T.StructField("part", T.StringType())])
DAY = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(4)] + [None]


class Stop(Exception):
    """Stands for a process that ends in the middle of a write."""


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/t", SCHEMA, "date")


def rows(table, *values):
    return table.spark.createDataFrame([(DAY[d], n, "x") for d, n in values], SCHEMA)


def held(df):
    assert all(r.part == "x" for r in df.collect())
    return sorted((DAY.index(r.date), r.n) for r in df.collect())


def test_versions_stay_readable(table):
    assert table.version() == 0 and held(table.read()) == []
    table.append(rows(table, (0, 1), (4, 2)))
    table.replace_partitions(rows(table, (4, 3), (1, 4)))
    begun = table.read()
    table.replace(rows(table, (2, 5)))
    table.replace(rows(table))
    assert [held(table.read(v)) for v in range(5)] == [[], [(0, 1), (4, 2)], [(0, 1), (1, 4), (4, 3)], [(2, 5)], []]
    assert held(begun) == [(0, 1), (1, 4), (4, 3)] and held(table.read()) == [] and table.version() == 4
    assert table.unused_folders(since=2).count() == 1 and table.unused_folders(since=4).count() == 5


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_stopped_change_is_not_seen(table, monkeypatch, step):
    table.append(rows(table, (0, 1), (1, 2)))

    def stop(self, *args, whole=getattr(VersionedTable, step), **more):
        if step == "_write":
            whole(self, *args, **more)
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, step, stop)
        for change in (table.append, table.replace, table.replace_partitions):
            with pytest.raises(Stop):
                change(rows(table, (1, 9)))
    assert held(table.read()) == [(0, 1), (1, 2)]
    table.replace_partitions(rows(table, (1, 9)))
    assert held(table.read()) == [(0, 1), (1, 9)]


def test_a_repeated_batch_adds_nothing(table):
    for label in ("a", "b", "a"):
        table.append(rows(table, (0, 1)), label)
    assert held(table.read()) == [(0, 1), (0, 1)]


def test_small_files_merge(table, monkeypatch):
    for k in range(8):
        table.append(rows(table, (0, k), (0, k), (4, k), (1, k)) if k else rows(table, (2, 0)))
    before = held(table.read())
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", lambda *args: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            table.merge_files()
    assert held(table.read()) == before
    table.merge_files(rows_per_file=10)
    files = {r.folder.partition("=")[2].partition("/")[2]: r.files for r in table.folders().collect()}
    assert held(table.read()) == before and len(files) == 4
    assert files["date=2025-01-01"] <= 2 and all(n == 1 for day, n in files.items() if day != "date=2025-01-01")
    version = table.version()
    table.merge_files(rows_per_file=10)
    assert table.version() == version


def test_merging_deals_many_days_to_as_many_tasks(table):
    """However few partitions a shuffle has by default, no task takes more than two files' worth of rows."""
    days = [(DAY[0] + dt.timedelta(days=k), k, "x") for k in range(16)]
    for _ in range(2):
        table.append(table.spark.createDataFrame(days, SCHEMA))
    table.merge_files()
    task = F.regexp_extract(F.col("_metadata.file_name"), "part-([0-9]+)", 1)
    folders = [f"{table.path}/data/{r.folder}" for r in table.folders().collect()]
    files = table.spark.read.parquet(*folders).select(task.alias("task"), "_metadata.file_path").distinct()
    assert len(folders) == 16 and max(r["count"] for r in files.groupBy("task").count().collect()) <= 2


def test_a_table_without_partitions(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", SCHEMA)
    table.append(rows(table, (0, 1)))
    table.append(rows(table, (0, 2)))
    table.merge_files()
    assert held(table.read()) == [(0, 1), (0, 2)] and [r.files for r in table.folders().collect()] == [1]
    table.replace_partitions(rows(table, (3, 3)))
    assert held(table.read()) == [(3, 3)]


def test_discarded_folder_is_gone_and_its_neighbour_stays(spark, tmp_path):
    for name in ("old", "new"):
        materialize(spark.range(3), f"{tmp_path}/{name}")
    discard(spark, f"{tmp_path}/old")
    assert [p.name for p in tmp_path.iterdir()] == ["new"] and spark.read.parquet(f"{tmp_path}/new").count() == 3
