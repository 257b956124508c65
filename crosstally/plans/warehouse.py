"""The reconciliation over named tables of a warehouse database."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import report_date
from crosstally.functions.sql import REPORT_DATE
from crosstally.plans.reconcile import RECONCILE_SQL, reconcile
from crosstally.session import materialize, run_folder
from crosstally.sinks.tables import TableName, replace_table

SOURCES = ("crm", "google_ads", "google_analytics", "views")


def refresh(spark: SparkSession, exports: dict[str, DataFrame], database: str, as_of: dt.date | str) -> None:
    """Load the exports into the database's tables, then rebuild its statistics from these alone.

    ``exports`` has a table for each name in ``SOURCES``. Missing tables are created,
    others replaced as a whole. Replacing drops a table first, so statistics are computed before
    that: an event count that is not an integer stops the run and leaves the old ones.
    """
    for name in SOURCES:
        replace_table(exports[name], TableName(f"{database}.{name}"))
    stats = reconcile(*(spark.table(f"{database}.{name}") for name in ("crm", "google_analytics", "google_ads")), as_of)
    replace_table(materialize(stats, run_folder(spark, "refresh") + "/statistics"), TableName(f"{database}.statistics"))


def rows_per_day(spark: SparkSession, database: str) -> DataFrame:
    """How many rows each of the five tables holds per day; null where a row has no readable date."""
    def counted(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        kind = dict(table.dtypes).get("date")
        day = F.lit(None).cast("date") if kind is None else report_date("date") if kind == "string" else F.col("date")
        return table.groupBy(day.alias("date")).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "date", "rows")

    return reduce(DataFrame.unionByName, map(counted, (*SOURCES, "statistics")))


# Rows per table and day after a refresh, as a DuckDB query.
WAREHOUSE_REFRESH_SQL = f"""
SELECT 'crm' AS table_name, date, count(*) AS rows FROM crm GROUP BY date
UNION ALL SELECT 'google_ads', date, count(*) FROM google_ads GROUP BY date
UNION ALL SELECT 'google_analytics', d, count(*) FROM (SELECT {REPORT_DATE} AS d FROM google_analytics) GROUP BY d
UNION ALL SELECT 'views', NULL, count(*) FROM report_views HAVING count(*) > 0
UNION ALL SELECT 'statistics', date, count(*) FROM ({RECONCILE_SQL}) GROUP BY date
"""
