"""Find and mend days of the stored analytics report that differ from the raw hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import compact_date
from crosstally.plans import ingest
from crosstally.plans.ingest import INGEST_BACKFILL_SQL, VIEW_STATUS_SQL
from crosstally.plans.validate import ANALYTICS_VALIDATE_SQL
from crosstally.session import materialize, run_folder
from crosstally.sinks.versions import VersionedTable
from crosstally.sources.schemas import ANALYTICS_REPORT


def report_table(spark, path: str) -> VersionedTable:
    return VersionedTable(spark, path, ANALYTICS_REPORT, "date")


def failed_days(hits: DataFrame, views: DataFrame) -> DataFrame:
    """Days on which some registered view delivered unusable data."""
    failed = ingest.failed_view_days(hits).join(views.distinct(), "viewId", "left_semi")
    return failed.select(compact_date("date").alias("date")).where("date is not null").distinct()


def compare_reports(stored: DataFrame, rebuilt: DataFrame, failed: DataFrame) -> DataFrame:
    """Per day, the rows of both reports, those without a partner in the other, and what to do.

    Equal rows are counted on both sides by one aggregate; a row stored more often than
    rebuilt has surplus copies. A day is held back when nothing can be rebuilt
    for it or a view failed, kept when both sides agree, and else to be replaced.
    """
    columns = ANALYTICS_REPORT.fieldNames()
    both = stored.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        rebuilt.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("r")))
    rows = both.groupBy(*columns).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    days = rows.groupBy("date").agg(
        F.sum("s").alias("stored_rows"), F.sum("r").alias("rebuilt_rows"),
        F.sum(F.greatest(F.col("r") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("r"), F.lit(0))).alias("surplus_rows"))
    held = (F.col("rebuilt_rows") == 0) | F.col("failed").isNotNull()
    same = (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0)
    return days.join(failed.withColumn("failed", F.lit(True)), "date", "left").select(
        *days.columns, F.when(held, "held").when(same, "kept").otherwise("replaced").alias("action"))


def repair_report(report: VersionedTable, hits: DataFrame, views: DataFrame) -> DataFrame:
    """Replace the days of the stored report that differ from the hits; returns the comparison before.

    All days change at once, so a stop leaves the report as it was and the next run repairs it.
    """
    folder = run_folder(hits.sparkSession, "report-repair")
    rebuilt = materialize(ingest.backfill_report(hits, views), f"{folder}/rebuilt")
    days = materialize(compare_reports(report.read(), rebuilt, failed_days(hits, views)), f"{folder}/days")
    wrong = days.where("action = 'replaced'").select("date")
    if not wrong.isEmpty():
        report.replace_partitions(rebuilt.join(wrong, "date", "left_semi"))
    return days


# The comparison of the stored report as it is with the hits, as a DuckDB query.
REPORT_REPAIR_SQL = """
WITH stored AS (""" + ANALYTICS_VALIDATE_SQL + """), rebuilt AS (""" + INGEST_BACKFILL_SQL + """),
failed AS (SELECT DISTINCT date FROM (""" + VIEW_STATUS_SQL + """) WHERE status = 'failed'),
s AS (SELECT date, count(*) AS n FROM stored GROUP BY date), r AS (SELECT date, count(*) AS n FROM rebuilt GROUP BY date),
missing AS (SELECT date, count(*) AS n FROM (SELECT * FROM rebuilt EXCEPT ALL SELECT * FROM stored) GROUP BY date),
surplus AS (SELECT date, count(*) AS n FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM rebuilt) GROUP BY date)
SELECT date, coalesce(s.n, 0) AS stored_rows, coalesce(r.n, 0) AS rebuilt_rows, coalesce(missing.n, 0) AS missing_rows,
       coalesce(surplus.n, 0) AS surplus_rows,
       CASE WHEN coalesce(r.n, 0) = 0 OR date IN (SELECT date FROM failed) THEN 'held'
            WHEN missing.n IS NULL AND surplus.n IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM s FULL JOIN r USING (date) LEFT JOIN missing USING (date) LEFT JOIN surplus USING (date)
"""
