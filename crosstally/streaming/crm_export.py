"""Stream jobs over the CRM export: de-duplication, daily volume and its alert.

Each job runs with an available-now trigger, so a scheduled run processes
what has landed and stops; the checkpoint folder carries offsets and state
from run to run, so a restart resumes where the last commit ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import before_utc_midnight, ratio_percent
from crosstally.operators import series
from crosstally.plans import alerts
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import CRM, OUTBOX
from crosstally.streaming.sources import group_key, run_to_end, upsert

# Days after a deal date's end during which its records still count.
CLOSE_AFTER_DAYS = 2


def dedup_export(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append each distinct CRM record once to a clean table; return that table.

    Records may arrive in any order and any number of times, so nothing is
    dropped for lateness. Each micro-batch is de-duplicated, then checked
    against the clean table, reading only the date partitions the batch
    touches, so the seen-set lives in the table rather than in unbounded
    stream state. New rows are written under ``(date, batch_id)`` with
    dynamic partition overwrite, and only earlier batches count as seen:
    a replayed batch rewrites its own partitions instead of adding rows.
    """
    cols = CRM.fieldNames()

    def append_new(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(cols).withColumn("_row", group_key(cols))
        if sink.existing_schema(spark, out_path) is not None:
            seen = (sink.in_partitions(spark.read.parquet(out_path), "date", batch).where(F.col("batch_id") < batch_id)
                    .select(group_key(cols).alias("_row")))
            rows = rows.join(seen, "_row", "left_anti")
        new = rows.drop("_row").withColumn("batch_id", F.lit(batch_id).cast("int"))
        if not new.isEmpty():
            sink.replace_partitions(spark, new, out_path, ["date", "batch_id"])

    query = (stream.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    if sink.existing_schema(spark, out_path) is None:
        return spark.createDataFrame([], CRM)
    return spark.read.parquet(out_path).select(*cols)


def _on_time(stream: DataFrame) -> DataFrame:
    """Records exported before midnight UTC that starts day ``date + 3``."""
    return stream.where(before_utc_midnight("exported_at", F.date_add("date", CLOSE_AFTER_DAYS + 1)))


def daily_volume_stream(spark: SparkSession, stream: DataFrame, counts_path: str, closed_path: str,
                        checkpoint: str, on_close=None) -> DataFrame:
    """Count on-time CRM records per day as the export streams in.

    A streaming aggregate keeps one state row per day (count and latest
    export time). Each micro-batch upserts the changed days into the count
    table, then republishes the closed days: those whose closing time lies
    before the latest export seen. Late records are dropped by rule, so
    counts do not depend on arrival order. ``on_close(closed_days)`` runs
    after each batch with the closed counts, for alerting.
    """
    agg = _on_time(stream).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("exported_at").alias("latest_export"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                close_days(batch)
        finally:
            batch.unpersist()

    def close_days(batch: DataFrame) -> None:
        upsert(spark, batch.select("date", "rows", "latest_export"), counts_path, ["date"], "date")
        counts = spark.read.parquet(counts_path)
        seen = counts.agg(F.max("latest_export").alias("seen"))
        closed = (series.with_span(counts, seen)
                  .where(~before_utc_midnight("seen", F.date_add("date", CLOSE_AFTER_DAYS + 1)))
                  .select("date", F.col("rows").cast("long").alias("rows")))
        sink.replace_table(closed, closed_path)
        if on_close is not None:
            on_close(spark.read.parquet(closed_path))

    query = (agg.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    if sink.existing_schema(spark, counts_path) is None:
        return spark.createDataFrame([], "date date, rows long")
    return spark.read.parquet(counts_path).select("date", F.col("rows").cast("long").alias("rows"))


def volume_drops(counts: DataFrame, min_pct: float = 70.0) -> DataFrame:
    """Days whose count fell below ``min_pct`` of a non-empty day before.

    Days between the first and last counted day without a count count 0.
    """
    days = series.calendar(series.span(counts))
    filled = series.with_previous(series.zero_filled(counts, days, ["date"]), [])
    ratio = ratio_percent("rows", "previous_rows")
    return (filled.select("date", "rows", "previous_rows", ratio.alias("ratio"))
            .where((F.col("previous_rows") > 0) & (F.col("ratio") < min_pct)))


def volume_alert_stream(spark: SparkSession, stream: DataFrame, recipients: DataFrame, folder: str,
                        min_pct: float = 70.0) -> DataFrame:
    """Raise the volume alert for each day as it closes; return all drops.

    After every micro-batch the closed days are checked and one outbox
    message per active volume recipient is written per alerting day (the
    outbox is partitioned by day, so a replayed batch rewrites, never
    duplicates). The returned drops cover every counted day.
    """
    people = alerts.active_recipients(recipients).where(F.col("rule") == "volume")

    def notify(closed: DataFrame) -> None:
        drops = volume_drops(closed, min_pct)
        messages = (drops.withColumn("rule", F.lit("volume")).join(people, "rule")
                    .select(F.col("date").alias("as_of"), "rule", "recipient",
                            F.lit(alerts.SUBJECT).alias("subject"),
                            F.format_string(alerts.VOLUME_TEMPLATE, F.col("ratio")).alias("body")))
        if not messages.isEmpty():
            sink.replace_partitions(spark, messages.select(*OUTBOX.fieldNames()), f"{folder}/outbox", ["as_of"])

    counts = daily_volume_stream(spark, stream, f"{folder}/crm_daily_counts", f"{folder}/crm_closed_days",
                                 f"{folder}/checkpoints/crm_volume", on_close=notify)
    return volume_drops(counts, min_pct)


# On-time records per deal date, as a DuckDB query.
CRM_STREAM_VOLUME_SQL = """
SELECT date, count(*) AS rows FROM crm
WHERE timezone('UTC', exported_at) < CAST(date + 3 AS TIMESTAMP) GROUP BY date
"""

# Each distinct CRM record once, as a DuckDB query.
CRM_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM crm"

# Days whose on-time count fell below 70% of a non-empty day before, as a DuckDB query.
VOLUME_ALERT_STREAM_SQL = """
WITH c AS (""" + CRM_STREAM_VOLUME_SQL + """),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
f AS (SELECT d.date, coalesce(c.rows, 0) AS rows, coalesce(p.rows, 0) AS previous_rows
      FROM days d LEFT JOIN c ON c.date = d.date LEFT JOIN c p ON p.date = d.date - 1)
SELECT date, rows, previous_rows, round(rows / previous_rows * 100, 1) AS ratio
FROM f WHERE previous_rows > 0 AND round(rows / previous_rows * 100, 1) < 70
"""
