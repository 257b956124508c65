"""Distinct visitors per site over any period, from one small stored summary per site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.sql import HOST
from crosstally.operators.crm import SITE_DAY, with_host
from crosstally.session import materialize, run_folder
from crosstally.sinks.versions import VersionedTable

SUMMARY = T.StructType([T.StructField("hostname", T.StringType()), T.StructField("date", T.DateType()), T.StructField("visitors", T.BinaryType())])
# Log2 of the counters in a HyperLogLog sketch: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14


def summary_table(spark, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SUMMARY, "date")


def merge_visits(crm: DataFrame, summaries: VersionedTable) -> None:
    """Add the visitors of CRM records to the summaries of their site-days.

    Only days on which some summary changes are written, so loading the same records again writes nothing.
    """
    visits = with_host(crm).where(F.col("google_client_id").isNotNull() & F.col("hostname").isNotNull())
    fresh = visits.groupBy(*SITE_DAY).agg(F.hll_sketch_agg("google_client_id", SKETCH_BITS).alias("visitors"))
    fresh = materialize(fresh, run_folder(crm.sparkSession, "visitors") + "/fresh")
    stored = summaries.read_partitions(fresh)
    both = fresh.withColumn("before", F.lit(None).cast("binary")).unionByName(stored.withColumn("before", F.col("visitors")))
    # The last union of a sketch with itself brings its estimate to one form, however it was put together. A visitor who
    # changes a sketch raises that by about one at least, so equal estimates mean that nobody is new.
    merged = both.groupBy(*SITE_DAY).agg(F.hll_union_agg("visitors").alias("visitors"), F.max("before").alias("before"))
    merged = materialize(merged.withColumn("visitors", F.hll_union("visitors", "visitors")), run_folder(crm.sparkSession, "visitors") + "/merged")
    days = [r.date for r in merged.where(~F.hll_sketch_estimate("visitors").eqNullSafe(F.hll_sketch_estimate("before"))).select("date").distinct().collect()]
    if days:
        summaries.replace_partitions(merged.where(F.col("date").isin(days)))


def active_visitors(summaries: DataFrame) -> DataFrame:
    """Visitors per site over the day, 7 days, 30 days and the month up to each day with visits."""
    day = F.unix_date("date")
    by_site = Window.partitionBy("hostname").orderBy(day)
    by_month = Window.partitionBy("hostname", F.trunc("date", "month")).orderBy(day)
    periods = {"1d": by_site.rangeBetween(0, 0), "7d": by_site.rangeBetween(-6, 0), "30d": by_site.rangeBetween(-29, 0),
               "month": by_month.rangeBetween(Window.unboundedPreceding, 0)}
    return summaries.select(*SITE_DAY, *(
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(w)).alias(f"visitors_{name}") for name, w in periods.items()))


# The exact counts that the estimates stand for, as a DuckDB query.
EXACT_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT {HOST} AS hostname, date, google_client_id AS id FROM crm WHERE google_client_id IS NOT NULL),
d AS (SELECT DISTINCT hostname, date FROM v WHERE hostname IS NOT NULL)
SELECT d.hostname, d.date, count(DISTINCT id) FILTER (v.date = d.date), count(DISTINCT id) FILTER (v.date > d.date - 7),
       count(DISTINCT id) FILTER (v.date > d.date - 30), count(DISTINCT id) FILTER (v.date >= date_trunc('month', d.date))
FROM d JOIN v ON v.hostname = d.hostname AND v.date BETWEEN d.date - 31 AND d.date GROUP BY d.hostname, d.date
"""
