"""Stream jobs give the batch answer whatever the file order, and resume
from their checkpoint without counting anything twice."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from crosstally.plans import reconcile
from crosstally.session import run_folder
from crosstally.sinks import tables as sink
from crosstally.sources.tables import Inputs
from crosstally.streaming import crm_export, hits_report
from crosstally.streaming import statistics as stream_stats
from crosstally.streaming.sources import stream_table
from tests.conftest import as_rows, duck


def split_into_files(source: str, name: str, parts: int, seed: int, folder: str | None = None,
                     first: int | None = None) -> tuple[str, list[pa.Table]]:
    """Write a table as ``parts`` files of shuffled rows; keep only the first ``first`` files now."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    folder = folder or tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for i, chunk in enumerate(chunks[:first]):
        pq.write_table(chunk, os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder, chunks


def write_rest(folder: str, name: str, chunks: list[pa.Table], start: int) -> None:
    for i, chunk in enumerate(chunks[start:], start):
        pq.write_table(chunk, os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_volume_stream_is_order_free_and_resumes(spark, odd_dir):
    expected = as_rows(duck(odd_dir).execute(crm_export.CRM_STREAM_VOLUME_SQL).fetchall())
    folder, chunks = split_into_files(odd_dir, "crm", 5, seed=1, first=2)
    out = run_folder(spark, "test-volume-stream")
    args = (f"{out}/counts", f"{out}/closed", f"{out}/ck")
    crm_export.daily_volume_stream(spark, stream_table(spark, folder, "crm", max_files_per_trigger=1), *args)
    write_rest(folder, "crm", chunks, 2)
    got = crm_export.daily_volume_stream(spark, stream_table(spark, folder, "crm", max_files_per_trigger=1),
                                         *args)
    assert as_rows(got.collect()) == expected
    again = crm_export.daily_volume_stream(spark, stream_table(spark, folder, "crm"), *args)
    assert as_rows(again.collect()) == expected


def test_streams_read_tables_kept_as_folders_of_part_files(spark, odd_dir):
    expected = as_rows(duck(odd_dir).execute(crm_export.CRM_STREAM_VOLUME_SQL).fetchall())
    landing = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.mkdir(f"{landing}/crm.parquet")
    _, chunks = split_into_files(odd_dir, "crm", 4, seed=10, folder=f"{landing}/crm.parquet", first=3)
    pq.write_table(chunks[3], f"{landing}/crm-later.parquet")
    pq.write_table(chunks[3], f"{landing}/crm_other.parquet")
    out = run_folder(spark, "test-part-files")
    got = crm_export.daily_volume_stream(spark, stream_table(spark, landing, "crm"), f"{out}/counts", f"{out}/closed", f"{out}/ck")
    assert as_rows(got.collect()) == expected


def test_volume_alert_of_an_export_without_records_on_time_is_empty(spark, small_dir):
    table = pq.read_table(os.path.join(small_dir, "crm.parquet"))
    late = pa.array([datetime(2100, 1, 1)] * table.num_rows, table.schema.field("exported_at").type)
    landing = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.mkdir(f"{landing}/crm.parquet")
    pq.write_table(table.set_column(table.schema.get_field_index("exported_at"), "exported_at", late), f"{landing}/crm.parquet/part-0.parquet")
    people = Inputs(spark, small_dir).alert_recipients
    got = crm_export.volume_alert_stream(spark, stream_table(spark, landing, "crm"), people, run_folder(spark, "test-late-export"))
    assert got.columns == ["date", "rows", "previous_rows", "ratio"] and got.collect() == []


def test_dedup_stream_writes_each_record_once(spark, odd_dir):
    expected = as_rows(duck(odd_dir).execute(crm_export.CRM_STREAM_DEDUP_SQL).fetchall())
    folder, chunks = split_into_files(odd_dir, "crm", 4, seed=2, first=1)
    out = run_folder(spark, "test-dedup-stream")
    crm_export.dedup_export(spark, stream_table(spark, folder, "crm"), f"{out}/clean", f"{out}/ck")
    write_rest(folder, "crm", chunks, 1)
    got = crm_export.dedup_export(spark, stream_table(spark, folder, "crm", max_files_per_trigger=1),
                                  f"{out}/clean", f"{out}/ck")
    assert as_rows(got.collect()) == expected


def test_hit_report_drops_view_days_that_turn_bad_later(spark, small_dir):
    expected = as_rows(duck(small_dir).execute(hits_report.HITS_STREAM_REPORT_SQL).fetchall())
    table = pq.read_table(os.path.join(small_dir, "hits.parquet"))
    bad = pa.compute.invert(pa.compute.match_substring_regex(
        pa.compute.fill_null(table["totalEvents"], ""), "^[0-9]+$"))
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pq.write_table(table.filter(pa.compute.invert(bad)), os.path.join(folder, "hits-000.parquet"))
    pq.write_table(table.filter(bad), os.path.join(folder, "hits-001.parquet"))
    views = Inputs(spark, small_dir).report_views
    got = hits_report.stream_report(spark, stream_table(spark, folder, "hits", max_files_per_trigger=1),
                                    views, run_folder(spark, "test-hit-stream"))
    assert as_rows(got.collect()) == expected


def test_statistics_stream_matches_batch_for_any_interleaving(spark, odd_dir):
    expected = as_rows(duck(odd_dir).execute(reconcile.RECONCILE_CORRECTED_SQL).fetchall())
    folder, _ = split_into_files(odd_dir, "crm", 3, seed=3)
    split_into_files(odd_dir, "google_analytics", 4, seed=4, folder=folder)
    split_into_files(odd_dir, "google_ads", 2, seed=5, folder=folder)
    got = stream_stats.stream_statistics(
        spark, stream_table(spark, folder, "crm", max_files_per_trigger=1),
        stream_table(spark, folder, "google_analytics", max_files_per_trigger=1),
        stream_table(spark, folder, "google_ads", max_files_per_trigger=1),
        run_folder(spark, "test-stat-stream"))
    assert as_rows(got.collect()) == expected


def test_hit_report_resumes_without_counting_twice(spark, odd_dir):
    expected = as_rows(duck(odd_dir).execute(hits_report.HITS_STREAM_REPORT_SQL).fetchall())
    folder, chunks = split_into_files(odd_dir, "hits", 4, seed=6, first=2)
    views = Inputs(spark, odd_dir).report_views
    out = run_folder(spark, "test-hit-resume")
    hits_report.stream_report(spark, stream_table(spark, folder, "hits", max_files_per_trigger=1), views, out)
    write_rest(folder, "hits", chunks, 2)
    got = hits_report.stream_report(spark, stream_table(spark, folder, "hits", max_files_per_trigger=1), views, out)
    assert as_rows(got.collect()) == expected


def test_statistics_stream_runs_before_the_ads_have_landed(spark, small_dir):
    t = Inputs(spark, small_dir)
    folder, _ = split_into_files(small_dir, "crm", 1, seed=7)
    split_into_files(small_dir, "google_analytics", 1, seed=8, folder=folder)
    out = run_folder(spark, "test-stat-late")

    def run():
        feeds = [stream_table(spark, folder, name) for name in ("crm", "google_analytics", "google_ads")]
        return as_rows(stream_stats.stream_statistics(spark, *feeds, out).collect())

    assert run() == as_rows(reconcile.reconcile(t.crm, t.google_analytics, t.google_ads.limit(0), mode="corrected").collect())
    split_into_files(small_dir, "google_ads", 1, seed=9, folder=folder)
    assert run() == as_rows(reconcile.reconcile(t.crm, t.google_analytics, t.google_ads, mode="corrected").collect())


def test_stored_days_outside_a_batch_are_not_read(spark, tmp_path):
    rows = spark.sql("SELECT id, date_add(date'2025-01-01', cast(id AS int)) AS date FROM range(9)")
    rows.write.partitionBy("date").parquet(f"{tmp_path}/table")
    found = sink.in_partitions(spark.read.parquet(f"{tmp_path}/table"), "date", rows.where("id in (2, 5)"))
    assert sorted(r.id for r in found.collect()) == [2, 5]
    assert "PartitionFilters: [date" in found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
