"""The paid-search conversion report kept current from the hit stream.

Each micro-batch is reduced to groups: per view, day and report dimensions,
the summed event counts of paid conversions and the number of hits whose count
is not a whole number. Hits of other categories fold into one group per
view and day, so a bad hit anywhere still fails its (view, day). No hit is
dropped for lateness: groups are keyed by the hit's own day.

The groups go to a table under their day and batch, so the stream itself keeps
no state, and a batch that is replayed after a stop replaces its own groups. Then
the report of the days in the batch is rebuilt from all their groups, so a
(view, day) that turns bad loses the rows it had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.expressions import (
    CONVERSION_CATEGORY, PAID_MEDIUM, compact_date, digits_to_long, is_digits,
)
from crosstally.plans.ingest import INGEST_BACKFILL_SQL, registry
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import REPORT_DIMENSIONS
from crosstally.streaming.sources import run_to_end

DIMS = [d for d in REPORT_DIMENSIONS if d != "date"]
GROUP = ["viewId", "date", "paid", *DIMS]
REPORT_COLUMNS = ["viewId", "date", *DIMS, "totalEvents"]


def report_groups(hits: DataFrame) -> DataFrame:
    """Per view, day and dimensions, the events and bad hits of a micro-batch.

    Day text is parsed once per group, not once per hit. Hits of impossible
    days are left out, as in the daily ingest.
    """
    paid = ((F.col("eventCategory") == CONVERSION_CATEGORY) & (F.col("sourceMedium") == PAID_MEDIUM))
    shaped = hits.select(
        "viewId", "date", F.coalesce(paid, F.lit(False)).alias("paid"),
        *[F.when(paid, F.col(d)).alias(d) for d in DIMS],
        F.when(paid, digits_to_long("totalEvents")).alias("events"),
        (~is_digits("totalEvents")).alias("bad"))
    groups = shaped.groupBy(*GROUP).agg(F.sum("events").alias("totalEvents"), F.count_if("bad").alias("bad_hits"))
    return groups.withColumn("date", compact_date("date")).where(F.col("date").isNotNull())


def rebuild_report(groups: DataFrame, views: DataFrame) -> DataFrame:
    """Report rows of paid groups, flagged ``usable`` when their (view, day) has no bad hit.

    Rows of a failed (view, day) stay in the table, flagged, so a day
    partition is always rewritten rather than left with stale rows.
    """
    pairs = groups.groupBy("viewId", "date").agg((F.sum("bad_hits") == 0).alias("usable"))
    summed = groups.where(F.col("paid")).groupBy(*GROUP).agg(F.sum("totalEvents").alias("totalEvents"))
    return (summed.join(pairs, ["viewId", "date"])
            .join(registry(views), "viewId")
            .select(*REPORT_COLUMNS[:-1], F.col("totalEvents").cast("long").alias("totalEvents"), "usable"))


def stream_report(spark: SparkSession, stream: DataFrame, views: DataFrame, folder: str) -> DataFrame:
    """Run the hit stream into the group table and the report; return the usable report rows."""
    groups_path, report_path = f"{folder}/hit_report_groups", f"{folder}/hit_report"

    def publish(batch: DataFrame, batch_id: int) -> None:
        groups = report_groups(batch).withColumn("batch_id", F.lit(batch_id).cast("int"))
        sink.replace_partitions(spark, groups, groups_path, ["date", "batch_id"])
        if sink.existing_schema(spark, groups_path) is not None:
            stored = spark.read.parquet(groups_path)
            touched = sink.in_partitions(stored, "date", stored.where(F.col("batch_id") == batch_id))
            sink.replace_partitions(spark, rebuild_report(touched, views), report_path, ["date"])

    query = (stream.writeStream.foreachBatch(publish)
             .option("checkpointLocation", f"{folder}/checkpoints/hit_report")
             .trigger(availableNow=True).start())
    run_to_end(query)
    if sink.existing_schema(spark, report_path) is None:
        return spark.createDataFrame([], _report_schema())
    return spark.read.parquet(report_path).where("usable").select(*REPORT_COLUMNS)


def _report_schema() -> T.StructType:
    return T.StructType([T.StructField("viewId", T.StringType()), T.StructField("date", T.DateType())]
                        + [T.StructField(d, T.StringType()) for d in DIMS]
                        + [T.StructField("totalEvents", T.LongType())])


# The final per-view report over all hit days, as a DuckDB query.
HITS_STREAM_REPORT_SQL = INGEST_BACKFILL_SQL.replace(
    "SELECT strptime(r.date, '%Y%m%d')::DATE AS date,", "SELECT r.viewId, strptime(r.date, '%Y%m%d')::DATE AS date,")
