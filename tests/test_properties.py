"""Properties the jobs keep: unique keys, conservation, order independence,
and reruns that leave tables as one run left them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crosstally import jobs
from crosstally.plans import ads_reports, crm_reports, daily, deals, ingest, models, reconcile
from crosstally.plans import statistics_reports as stats_reports
from crosstally.session import run_folder
from crosstally.sinks import tables as sink
from crosstally.sources.tables import Inputs
from crosstally.streaming import crm_export
from tests.conftest import as_rows, duck


def test_statistics_keys_are_unique(spark, odd_dir):
    stats = jobs.reconcile_statistics(spark, odd_dir)
    assert stats.count() == stats.select("hostname", "date").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    as_of = reconcile.default_as_of(t.crm)
    base = reconcile.reconcile(t.crm, t.google_analytics, t.google_ads, as_of)
    shuffled = reconcile.reconcile(t.crm.repartition(7, "url").sortWithinPartitions(F.rand(3)),
                                   t.google_analytics.repartition(5), t.google_ads.repartition(3, "date"),
                                   as_of)
    assert as_rows(base.collect()) == as_rows(shuffled.collect())


def test_fractional_attribution_conserves_conversions(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    split = ads_reports.fractional_attribution(t.google_ads, t.google_analytics)
    total = t.google_ads.agg(F.sum(F.coalesce("conversions", F.lit(0.0)))).first()[0]
    assert split.agg(F.sum("conversions")).first()[0] == pytest.approx(total, rel=1e-9)


def test_em_attribution_conserves_conversions(spark, small_dir):
    t = Inputs(spark, small_dir)
    em = models.em_attribution(spark, t.crm, t.google_analytics, t.google_ads)
    total = t.google_ads.agg(F.sum(F.coalesce("conversions", F.lit(0.0)))).first()[0]
    assert em.agg(F.sum("em_conversions")).first()[0] == pytest.approx(total, rel=1e-9)


def test_corrected_attribution_keeps_every_ad_row(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    assert ads_reports.ads_host_attribution(t.google_ads, t.google_analytics).count() == t.google_ads.count()


def test_day_replacement_is_idempotent_and_empty_batch_keeps_rows(spark, small_dir):
    t = Inputs(spark, small_dir)
    as_of = ingest.latest_hit_day(t.hits) + dt.timedelta(days=1)
    wh = daily.Warehouse(run_folder(spark, "test-ingest"))
    once = as_rows(daily.ingest_day(spark, t.hits, t.report_views, as_of, wh).collect())
    twice = as_rows(daily.ingest_day(spark, t.hits, t.report_views, as_of, wh).collect())
    assert once == twice and once
    ingest.replace_report_days(spark, ingest.daily_report(t.hits, t.report_views, as_of).where("false"),
                               wh.google_analytics)
    assert as_rows(ingest.read_report(spark, wh.google_analytics).collect()) == once


def test_append_twice_doubles_rows(spark, small_dir):
    t = Inputs(spark, small_dir)
    as_of = ingest.latest_hit_day(t.hits) + dt.timedelta(days=1)
    rows = ingest.daily_report(t.hits, t.report_views, as_of)
    path = run_folder(spark, "test-append") + "/report"
    ingest.append_report(spark, rows, path)
    ingest.append_report(spark, rows, path)
    assert ingest.read_report(spark, path).count() == 2 * rows.count()


def test_append_checks_the_schema(spark, small_dir):
    path = run_folder(spark, "test-schema") + "/report"
    t = Inputs(spark, small_dir)
    as_of = ingest.latest_hit_day(t.hits) + dt.timedelta(days=1)
    ingest.append_report(spark, ingest.daily_report(t.hits, t.report_views, as_of), path)
    wrong = ingest.daily_report(t.hits, t.report_views, as_of).withColumn("totalEvents", F.lit("1"))
    with pytest.raises(sink.SchemaMismatch):
        sink.append_rows(spark, wrong, path, ["date"])


def test_daily_run_twice_leaves_the_same_tables(spark, small_dir):
    t = Inputs(spark, small_dir)
    as_of = reconcile.default_as_of(t.crm)
    wh = daily.Warehouse(run_folder(spark, "test-daily"))
    args = (t.crm, t.google_analytics, t.google_ads, t.hits, t.report_views, t.alert_recipients, as_of, wh)
    first = as_rows(daily.run_day(spark, *args).collect())
    tables = ["google_analytics", "statistics", "discrepancy_breaches", "outbox", "view_status"]
    snapshot = {n: as_rows(spark.read.parquet(getattr(wh, n)).collect()) for n in tables}
    second = as_rows(daily.run_day(spark, *args).collect())
    assert first == second
    for n in tables:
        assert as_rows(spark.read.parquet(getattr(wh, n)).collect()) == snapshot[n], n


def test_deal_merges_in_parts_equal_one_merge(spark, odd_dir):
    crm = Inputs(spark, odd_dir).crm
    middle = crm.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    whole = run_folder(spark, "test-deals-whole")
    parts = run_folder(spark, "test-deals-parts")
    expected = as_rows(deals.merge_export(spark, crm, whole + "/t").collect())
    deals.merge_export(spark, crm.where(F.col("exported_at") <= F.lit(middle)), parts + "/t")
    merged = as_rows(deals.merge_export(spark, crm, parts + "/t").collect())
    again = as_rows(deals.merge_export(spark, crm, parts + "/t").collect())
    assert merged == expected == again


def test_incremental_statistics_equal_a_full_rebuild(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    c1, c2 = stats_reports.default_cutoffs(t.crm)
    folder = run_folder(spark, "test-incremental")
    got = stats_reports.incremental_update(spark, t.crm, t.google_analytics, t.google_ads, c1, c2,
                                           folder + "/stats", folder + "/cutoff")
    full = reconcile.reconcile(t.crm.where(F.col("exported_at") < F.lit(c2)), t.google_analytics,
                               t.google_ads, mode="corrected")
    assert as_rows(got.collect()) == as_rows(full.collect())


def test_backfill_day_equals_that_days_run(spark, small_dir):
    t = Inputs(spark, small_dir)
    day = reconcile.latest_date(t.crm) - dt.timedelta(days=3)
    folded = stats_reports.backfill_statistics(t.crm, t.google_analytics, t.google_ads, day, day)
    run = reconcile.reconcile(t.crm, t.google_analytics, t.google_ads, day + dt.timedelta(days=1))
    assert as_rows(folded.collect()) == as_rows(run.where(F.col("date") == F.lit(day)).collect())


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    expected = as_rows(duck(odd_dir).execute(crm_reports.CRM_LATE_ROWS_SQL).fetchall())
    volume = as_rows(duck(odd_dir).execute(crm_export.CRM_STREAM_VOLUME_SQL).fetchall())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert as_rows(jobs.crm_late_rows(spark, odd_dir).collect()) == expected
        assert as_rows(jobs.crm_stream_volume(spark, odd_dir).collect()) == volume
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_deal_merge_rerun_after_a_crash_counts_nothing_twice(spark, odd_dir, monkeypatch):
    crm = Inputs(spark, odd_dir).crm
    folder = run_folder(spark, "test-deals-crash")
    expected = as_rows(deals.merge_export(spark, crm, folder + "/whole").collect())

    def stop(*_):
        raise InterruptedError

    # The part is written, but the merge stops before publishing it.
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(deals.VersionedTable, "_publish", stop)
        deals.merge_export(spark, crm, folder + "/t")
    assert as_rows(deals.merge_export(spark, crm, folder + "/t").collect()) == expected
    assert as_rows(deals.merge_export(spark, crm, folder + "/t").collect()) == expected


def test_deal_merge_writes_only_new_deals_and_combines_parts(spark, small_dir, monkeypatch):
    monkeypatch.setattr(deals, "MOST_PARTS", 3)
    crm = Inputs(spark, small_dir).crm
    folder = run_folder(spark, "test-deals-daily")
    table = deals.VersionedTable(spark, folder + "/t", deals.SCHEMA)
    cuts = crm.agg(F.percentile_approx("exported_at", [0.9, 0.92, 0.94, 0.96, 1.0])).first()[0]
    for k, cut in enumerate(cuts):
        merged = deals.merge_export(spark, crm.where(F.col("exported_at") <= F.lit(cut)), folder + "/t")
        if k == 1:
            new = crm.where((F.col("exported_at") > F.lit(cuts[0])) & (F.col("exported_at") <= F.lit(cut)))
            assert min(r.rows for r in table.folders().collect()) == new.where("deal_id is not null").select("deal_id").distinct().count()
    assert table.folders().count() == 2  # the fourth merge made one part of all
    assert as_rows(merged.collect()) == as_rows(deals.merge_export(spark, crm, folder + "/whole").collect())

