"""Statistics published as whole monthly versions, each as it was known when its month began."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.expressions import utc_date
from crosstally.operators import ads as ads_ops
from crosstally.operators import analytics as ga_ops
from crosstally.operators.crm import SITE_DAY, paid_deals
from crosstally.plans.reconcile import RECONCILE_CORRECTED_SQL, combine
from crosstally.session import materialize, run_folder
from crosstally.sinks.versions import VersionedTable
from crosstally.sources.schemas import STATISTICS

PUBLISHED = T.StructType([T.StructField("version", T.DateType()), *STATISTICS.fields])


def published_table(spark, path: str) -> VersionedTable:
    return VersionedTable(spark, path, PUBLISHED, "version")


def publish(statistics: DataFrame, name: dt.date, table: VersionedTable) -> None:
    """Make statistics readable as one more version, or in place of the version of that name."""
    table.replace_partitions(statistics.withColumn("version", F.lit(name)))


def latest(table: VersionedTable) -> DataFrame:
    """The statistics of the newest version that is complete."""
    rows = table.read()
    newest = rows.agg(F.max("version")).first()[0]
    return rows.where(F.col("version") == F.lit(newest)).select(*STATISTICS.fieldNames())


def publish_months(crm: DataFrame, ga: DataFrame, ads: DataFrame, table: VersionedTable) -> DataFrame:
    """Publish a version for the month after each one in which records were exported, oldest first.

    The sources are read once. CRM counts are kept per export month, and a version sums those before it.
    """
    folder = run_folder(crm.sparkSession, "published")
    exported = F.trunc(utc_date("exported_at"), "month")
    counts = materialize(paid_deals(crm).groupBy(*SITE_DAY, exported.alias("exported")).agg(
        F.count("deal_id").alias("deals"), F.count_if(F.col("click_id").isNull()).alias("unclicked")), f"{folder}/crm")
    events = materialize(ga_ops.site_day_events(ga_ops.typed_report(ga)), f"{folder}/analytics")
    conversions = materialize(ads_ops.site_day_ads(ads, ga), f"{folder}/ads")
    for r in crm.select(F.add_months(exported, 1).alias("name")).distinct().orderBy("name").collect():
        known = counts.where(F.col("exported") < F.lit(r.name)).groupBy(*SITE_DAY).agg(
            F.sum("deals").alias("crm_deals"), F.nullif(F.sum("unclicked"), F.lit(0)).alias("deals_without_gclid"))
        publish(combine(known, events, conversions), r.name, table)
    return table.read()


def _version_sql(crm: str) -> str:
    return RECONCILE_CORRECTED_SQL.replace("FROM crm WHERE utm_source", f"FROM {crm} WHERE utm_source")


# The version of one month, given as ``{name}``, as a DuckDB query.
STATISTICS_VERSION_SQL = "SELECT DATE '{name}' AS version, * FROM (" + _version_sql(
    "(SELECT * FROM crm WHERE timezone('UTC', exported_at) < TIMESTAMP '{name} 00:00:00')") + ")"
