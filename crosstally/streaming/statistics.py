"""Corrected statistics kept current while CRM, report and ad rows stream in.

Each feed runs one or two streaming aggregates into small partial tables:

* CRM: paid records per site and day (deal ids, records without click id)
* report: events per site and day, and rows per (ad group, host)
* ads: conversions per ad group and day

All are sums and counts, so arrival order and interleaving do not matter,
and each micro-batch upserts its changed groups (replaying a batch writes
the same totals). The statistics are then rebuilt from the partial tables,
which are orders of magnitude smaller than the feeds; the host of an ad
group is re-derived each time, so it may change as report rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import strict_long, report_date
from crosstally.operators.analytics import ADS_TRIPLE, GA_TRIPLE
from crosstally.operators.crm import paid_deals
from crosstally.plans.reconcile import RECONCILE_CORRECTED_SQL, combine
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import STATISTICS
from crosstally.streaming.sources import bucket, run_to_end, upsert


def _run(spark: SparkSession, agg: DataFrame, path: str, keys: list[str], partition: str,
         checkpoint: str) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                upsert(spark, batch, path, keys, partition)
        finally:
            batch.unpersist()
    query = (agg.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def crm_partials(crm_stream: DataFrame) -> DataFrame:
    return (paid_deals(crm_stream).groupBy("hostname", "date")
            .agg(F.count("deal_id").alias("crm_deals"),
                 F.count_if(F.col("click_id").isNull()).alias("no_click")))


def report_day_partials(ga_stream: DataFrame) -> DataFrame:
    return (ga_stream.select("hostname", report_date("date").alias("date"),
                             strict_long("totalEvents", "totalEvents").alias("ev"))
            .groupBy("hostname", "date").agg(F.sum("ev").alias("ga_deals")))


def report_host_partials(ga_stream: DataFrame) -> DataFrame:
    valid = F.col("hostname").isNotNull()
    for c in GA_TRIPLE:
        valid = valid & F.col(c).isNotNull()
    return (ga_stream.where(valid).groupBy(*GA_TRIPLE, "hostname").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("bucket", bucket(GA_TRIPLE)))


def ads_partials(ads_stream: DataFrame) -> DataFrame:
    return (ads_stream.groupBy(*ADS_TRIPLE, "date")
            .agg(F.sum(F.coalesce("conversions", F.lit(0.0))).alias("conversions")))


def statistics_from_partials(crm: DataFrame, report_days: DataFrame, report_hosts: DataFrame,
                             ads: DataFrame) -> DataFrame:
    """The corrected statistics from what the feeds' partial tables hold."""
    crm_sd = crm.select("hostname", "date", "crm_deals", F.nullif(F.col("no_click"), F.lit(0)).alias("deals_without_gclid"))
    hosts = (report_hosts.groupBy(*GA_TRIPLE)
             .agg(F.min_by("hostname", F.struct(-F.col("n"), F.col("hostname"))).alias("hostname"))
             .withColumnsRenamed(dict(zip(GA_TRIPLE, ADS_TRIPLE))))
    ads_sd = ads.join(hosts, ADS_TRIPLE).groupBy("hostname", "date").agg(F.sum("conversions").alias("ads_deals"))
    return combine(crm_sd, report_days, ads_sd)


def stream_statistics(spark: SparkSession, crm_stream: DataFrame, ga_stream: DataFrame,
                      ads_stream: DataFrame, folder: str) -> DataFrame:
    """Run the three feeds into their partial tables and update the statistics.

    A feed that has not landed yet counts as empty. Only site-days whose figures
    changed are written to the stored statistics.
    """
    partials = []
    for name, groups, keys, partition in [
        ("crm", crm_partials(crm_stream), ["hostname", "date"], "date"),
        ("report_days", report_day_partials(ga_stream), ["hostname", "date"], "date"),
        ("report_hosts", report_host_partials(ga_stream), [*GA_TRIPLE, "hostname"], "bucket"),
        ("ads", ads_partials(ads_stream), [*ADS_TRIPLE, "date"], "date"),
    ]:
        path = f"{folder}/partials/{name}"
        _run(spark, groups, path, keys, partition, f"{folder}/checkpoints/{name}")
        landed = sink.existing_schema(spark, path) is not None
        partials.append(spark.read.parquet(path) if landed else sink.empty(spark, groups.schema))
    stats, path = statistics_from_partials(*partials), f"{folder}/statistics"
    if sink.existing_schema(spark, path) is not None:
        stats = stats.subtract(sink.read_table(spark, path, STATISTICS))
    upsert(spark, stats.checkpoint(), path, ["hostname", "date"], "date")
    return sink.read_table(spark, path, STATISTICS)


# The corrected statistics over the full feeds, as a DuckDB query.
RECONCILE_STREAM_SQL = RECONCILE_CORRECTED_SQL
