"""A current deal table kept from the repeated CRM export.

The export repeats a deal once per stage change. The deal table shows one
row per deal: its latest exported record, and how many records it has.
Each merge takes only records exported after the last merged export time and adds
its deals as one small part, so it writes no more than what is new. Readers
combine the parts, and now and then a merge rewrites them as one. A part and
its export time are published together, so a rerun of the same export, or a
restart after a crash, merges nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.sinks.versions import VersionedTable
from crosstally.sources.schemas import CRM

DEAL_COLUMNS = ["deal_id", "date", "utm_source", "click_id", "url", "current_stage", "exported_at", "records"]
# Newer record wins; among equal export times the greater text values, NULL lowest.
PRECEDENCE = ["exported_at", "current_stage", "url", "click_id", "utm_source", "date"]
SHOWN = [c for c in DEAL_COLUMNS if c not in ("deal_id", "records")]
SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "records" else CRM[c].dataType) for c in DEAL_COLUMNS])
# Parts that a reader combines at most.
MOST_PARTS = 32


def latest_per_deal(rows: DataFrame, records: F.Column = None) -> DataFrame:
    """One row per non-NULL deal id: the winning record and the sum of ``records``, by default 1 for each row.

    ``max_by`` over a struct key is order-independent, so the winner does
    not depend on how rows are read or merged; the aggregate is partial, so
    a deal with very many records is combined map-side first.
    """
    best = F.max_by(F.struct(*SHOWN), F.struct(*PRECEDENCE))
    return (rows.where(F.col("deal_id").isNotNull())
            .groupBy("deal_id").agg(best.alias("r"), F.sum(F.lit(1) if records is None else records).alias("records"))
            .select("deal_id", *[F.col("r")[c].alias(c) for c in SHOWN], "records"))


def current_deals(table: VersionedTable) -> DataFrame:
    """The deal table as merged so far, one row per deal."""
    return latest_per_deal(table.read(), F.col("records"))


def merge_export(spark: SparkSession, crm: DataFrame, table_path: str) -> DataFrame:
    """Merge records exported after the last merge into the deal table; return the current deals."""
    table = VersionedTable(spark, table_path, SCHEMA)
    reached = table.log().agg(F.max(F.col("label").cast("long"))).first()[0]
    fresh = crm if reached is None else crm.where(F.col("exported_at") > F.timestamp_micros(F.lit(reached)))
    newest = fresh.agg(F.unix_micros(F.max("exported_at"))).first()[0]
    if newest is not None:
        table.append(latest_per_deal(fresh), label=str(newest))
        if table.folders().count() > MOST_PARTS:
            table.replace(current_deals(table))
    return current_deals(table)


CRM_DEAL_UPSERT_SQL = """
SELECT deal_id, arg_max_null(date, k) AS date, arg_max_null(utm_source, k) AS utm_source, arg_max_null(click_id, k) AS click_id,
       arg_max_null(url, k) AS url, arg_max_null(current_stage, k) AS current_stage, max(exported_at) AS exported_at,
       count(*) AS records
FROM (SELECT *, (exported_at, coalesce(current_stage, ''), current_stage IS NOT NULL, coalesce(url, ''),
                 url IS NOT NULL, coalesce(click_id, ''), click_id IS NOT NULL, coalesce(utm_source, ''),
                 utm_source IS NOT NULL, date) AS k
      FROM crm WHERE deal_id IS NOT NULL)
GROUP BY deal_id
"""
