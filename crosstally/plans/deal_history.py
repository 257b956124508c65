"""Every deal's sales stages with the periods in which they held.

The history table keeps what the export said: per deal and export time, its
stage. Periods follow from that when the table is read, so they don't depend on the
order in which exports are merged: a late record can still split a period.
A merge reads and rewrites only the export days on which it has news.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.expressions import utc_date
from crosstally.session import materialize, run_folder
from crosstally.sinks.versions import VersionedTable

SIGHTINGS = T.StructType([
    T.StructField("deal_id", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("exported_at", T.TimestampType()), T.StructField("export_day", T.DateType()),
])


def history_table(spark, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SIGHTINGS, "export_day")


def merge_stages(crm: DataFrame, history: VersionedTable) -> DataFrame:
    """Merge export records into the history and return its periods.

    Of several stages at one time the greatest holds. Records that the history has already
    write nothing.
    """
    sightings = (crm.where(F.col("deal_id").isNotNull())
                 .select("deal_id", F.col("current_stage").alias("stage"), "exported_at", utc_date("exported_at").alias("export_day")))
    known = history.read_partitions(sightings)
    both = sightings.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
    held = F.max(F.when(F.col("known"), F.col("stage")))
    merged = materialize(
        both.groupBy("deal_id", "exported_at", "export_day")
        .agg(F.max("stage").alias("stage"), (~F.bool_or("known") | ~held.eqNullSafe(F.max("stage"))).alias("is_news")),
        run_folder(crm.sparkSession, "deal-stages") + "/merged")
    days = [r[0] for r in merged.where("is_news").select("export_day").distinct().collect()]
    if days:
        history.replace_partitions(merged.where(F.col("export_day").isin(days)))
    return periods(history.read())


def periods(sightings: DataFrame) -> DataFrame:
    """One row per deal and unbroken run of one stage; ``valid_to`` is open for the last."""
    in_order = Window.partitionBy("deal_id").orderBy("exported_at")
    begun = (sightings.withColumns({"before": F.lag("stage").over(in_order), "place": F.row_number().over(in_order)})
             .where((F.col("place") == 1) | ~F.col("before").eqNullSafe(F.col("stage"))))
    return begun.select("deal_id", "stage", F.col("exported_at").alias("valid_from"),
                        F.lead("exported_at").over(in_order).alias("valid_to"))


def stages_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Every deal's stage at a moment, for deals exported by then."""
    still = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return history.where((F.col("valid_from") <= F.lit(moment)) & still).select("deal_id", "stage")


# Stage periods of the whole export, as a DuckDB query.
DEAL_STAGE_HISTORY_SQL = """
WITH seen AS (SELECT deal_id, exported_at, max(current_stage) AS stage FROM crm WHERE deal_id IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, lag(stage) OVER w AS before, row_number() OVER w AS place FROM seen WINDOW w AS (PARTITION BY deal_id ORDER BY exported_at))
SELECT deal_id, stage, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY deal_id ORDER BY exported_at) AS valid_to
FROM runs WHERE place = 1 OR before IS DISTINCT FROM stage
"""
