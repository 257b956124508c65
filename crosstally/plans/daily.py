"""The daily pipeline over a warehouse folder, restartable for the same date.

Tables under ``warehouse``:

* ``google_analytics``: the stored conversion report, partitioned by date
* ``report_seed_begun``, ``report_seed_done``: markers of the report's first load
* ``view_status``: per view and day, whether the report could be built
* ``statistics``: the reconciliation, replaced as a whole each run
* ``discrepancy_breaches``: the full breach table of the last run
* ``outbox``: alert messages, partitioned by run date

Every write either replaces a whole table or the partitions the run covers,
so a rerun, or a restart after a crash, leaves the same tables as one run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import as_date, date_lit
from crosstally.operators.analytics import typed_report
from crosstally.plans import alerts, ingest, reconcile
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import ANALYTICS_REPORT, STATISTICS


class Warehouse:
    """Locations of the tables the daily jobs write."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def seed_report(spark: SparkSession, ga_raw: DataFrame, wh: Warehouse) -> None:
    """Create the stored report from an existing export, once.

    A count that is not an integer stops the run, as it stops the reconciliation;
    rows without a readable date are kept without one. An existing stored report
    is left as it is, unless a run began to seed it and stopped before the end:
    small marker tables are written before and after the rows.
    """
    def exists(path: str) -> bool:
        return sink.existing_schema(spark, path) is not None

    begun = exists(wh.report_seed_begun)
    if exists(wh.report_seed_done) or exists(wh.google_analytics) and not begun:
        return
    marker = spark.range(1)
    sink.replace_table(marker, wh.report_seed_begun)
    sink.replace_table(typed_report(ga_raw).select(*ANALYTICS_REPORT.fieldNames()), wh.google_analytics, ["date"])
    sink.replace_table(marker, wh.report_seed_done)


def ingest_day(spark: SparkSession, hits: DataFrame, views: DataFrame, as_of: dt.date | str,
               wh: Warehouse) -> DataFrame:
    """Replace the stored report's rows for ``as_of - 1`` and record view status.

    Returns the stored rows of that day. An empty day leaves the stored
    rows of that date in place.
    """
    as_of = as_date(as_of)
    day = as_of - dt.timedelta(days=1)
    rows = ingest.daily_report(hits, views, as_of)
    ingest.replace_report_days(spark, rows, wh.google_analytics)
    day_hits = ingest.hits_in_days(hits, day, day)
    ingest.write_status(spark, ingest.view_status(day_hits, views, day), wh.view_status)
    return ingest.read_report(spark, wh.google_analytics).where(F.col("date") == date_lit(day))


def backfill(spark: SparkSession, hits: DataFrame, views: DataFrame, first: dt.date | str | None,
             last: dt.date | str | None, wh: Warehouse) -> DataFrame:
    """Replace the stored report's partitions for every day in [first, last].

    All days are built in one job and written with dynamic partition
    overwrite, so a restart rewrites days already written instead of
    duplicating them.
    """
    rows = ingest.backfill_report(hits, views, first, last)
    ingest.replace_report_days(spark, rows, wh.google_analytics)
    stored = ingest.read_report(spark, wh.google_analytics)
    if first is not None:
        stored = stored.where(F.col("date") >= date_lit(as_date(first)))
    if last is not None:
        stored = stored.where(F.col("date") <= date_lit(as_date(last)))
    return stored


def run_day(spark: SparkSession, crm: DataFrame, ga_raw: DataFrame, ads: DataFrame, hits: DataFrame,
            views: DataFrame, recipients: DataFrame, as_of: dt.date | str, wh: Warehouse,
            tolerance: float = 10.0, max_rows: int = 100, min_pct: float = 70.0) -> DataFrame:
    """Ingest, reconcile, alert and fill the outbox for one run date.

    Returns the outbox rows of the run date.
    """
    as_of = as_date(as_of)
    seed_report(spark, ga_raw, wh)
    ingest_day(spark, hits, views, as_of, wh)
    report = ingest.read_report(spark, wh.google_analytics)
    stats = reconcile.reconcile(crm, report, ads, as_of)
    sink.replace_table(stats, wh.statistics)
    stored = sink.read_table(spark, wh.statistics, STATISTICS)
    breach_rows = alerts.breaches(stored, tolerance)
    sink.replace_table(breach_rows, wh.discrepancy_breaches)
    stored_breaches = sink.read_table(spark, wh.discrepancy_breaches, STATISTICS)
    digest = alerts.digest(stored_breaches, as_of, max_rows)
    volume = alerts.volume_check(crm, as_of, min_pct)
    messages = alerts.outbox(digest, volume, recipients, as_of)
    return alerts.write_outbox(spark, messages, wh.outbox, as_of, alerts.RULES).where(F.col("as_of") == date_lit(as_of))
