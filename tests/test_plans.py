"""The physical plans are the ones wanted at scale: no Python in the hot
path, filters and column pruning at the Parquet scan, one scan where one
suffices."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from crosstally.plans import alerts, ingest, models, reconcile, statistics_reports
from crosstally.sources.tables import Inputs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reconcile_runs_without_python(spark, small_dir):
    t = Inputs(spark, small_dir)
    for mode in reconcile.MODES:
        text = plan(reconcile.reconcile(t.crm, t.google_analytics, t.google_ads, dt.date(2025, 5, 1), mode=mode))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_reconcile_prunes_crm_columns_and_pushes_the_channel_filter(spark, small_dir):
    t = Inputs(spark, small_dir)
    text = plan(reconcile.reconcile(t.crm, t.google_analytics, t.google_ads, dt.date(2025, 5, 1)))
    crm_scan = [ln for ln in text.splitlines() if "ReadSchema" in ln and "utm_source" in ln]
    assert crm_scan and all("google_client_id" not in ln and "previous_stage" not in ln for ln in crm_scan)
    assert "EqualTo(utm_source,adwords)" in text
    assert "EqualTo(date,2025-04-30)" in text


def test_volume_check_scans_the_crm_once_for_two_days(spark, small_dir):
    text = plan(alerts.volume_check(Inputs(spark, small_dir).crm, dt.date(2025, 5, 1)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "In(date" in text or "Or(EqualTo(date" in text


def test_daily_ingest_reads_one_day_of_hits(spark, small_dir):
    t = Inputs(spark, small_dir)
    text = plan(ingest.daily_report(t.hits, t.report_views, dt.date(2025, 5, 1)))
    assert "EqualTo(date,20250430)" in text
    assert "BroadcastHashJoin" in text


def test_forecast_is_one_aggregate_and_site_health_reads_the_crm_twice(spark, small_dir):
    t = Inputs(spark, small_dir)
    text = plan(models.volume_forecast(spark, t.crm, dt.date(2025, 5, 1)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1 and "Join" not in text and "Python" not in text
    text = plan(statistics_reports.site_day_health(t.crm, t.google_analytics, t.google_ads))
    assert len(re.findall(r"Location: .*crm\.parquet", text)) == 2
