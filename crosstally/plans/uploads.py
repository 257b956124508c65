"""Hand paid deals to the ad platform, each once.

A run writes its batch to the upload table, which hands it over, and then records its
deals in the ledger. A run that stops in between leaves a batch that the ledger
lacks; the next run records it before it looks for new deals. So no stop loses a deal or
hands it over twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.expressions import PAID_CHANNEL, usable_click
from crosstally.sinks.versions import VersionedTable

UPLOAD = T.StructType([
    T.StructField("deal_id", T.StringType()), T.StructField("click_id", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("batch", T.LongType()),
])
LEDGER = T.StructType([UPLOAD["deal_id"], UPLOAD["batch"]])


def upload_tables(spark, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """The upload table and the ledger under a folder."""
    return (VersionedTable(spark, f"{folder}/uploads", UPLOAD, "batch"),
            VersionedTable(spark, f"{folder}/ledger", LEDGER, "batch"))


def unreported_deals(crm: DataFrame, channel: str = PAID_CHANNEL) -> DataFrame:
    """Paid deals with a click that no record calls reported, with the click and date of their first such record.

    One aggregate over the export finds both; ties go to the smallest click id, then the smallest date.
    """
    paid = (F.col("utm_source") == channel) & usable_click("click_id")
    first = F.min(F.when(paid, F.struct("exported_at", "click_id", "date")))
    deals = (crm.where(F.col("deal_id").isNotNull()).groupBy("deal_id")
             .agg(first.alias("first"), F.coalesce(F.bool_or("conversion_sent"), F.lit(False)).alias("reported")))
    return deals.where(F.col("first").isNotNull() & ~F.col("reported")).select("deal_id", "first.click_id", "first.date")


def record_uploads(uploads: VersionedTable, ledger: VersionedTable) -> None:
    """Enter the batches that were handed over but not recorded."""
    recorded = ledger.read().select("batch").distinct()
    for r in uploads.read().select("batch").distinct().join(recorded, "batch", "left_anti").orderBy("batch").collect():
        batch = uploads.read().where(F.col("batch") == r.batch)
        ledger.append(batch.select("deal_id", "batch"), label=f"batch {r.batch}")


def hand_over(crm: DataFrame, uploads: VersionedTable, ledger: VersionedTable) -> DataFrame:
    """Upload the deals that are due and not in the ledger; returns this run's batch."""
    record_uploads(uploads, ledger)
    number = uploads.version() + 1
    due = unreported_deals(crm).join(ledger.read().select("deal_id"), "deal_id", "left_anti")
    uploads.append(due.withColumn("batch", F.lit(number).cast("long")))
    record_uploads(uploads, ledger)
    return uploads.read().where(F.col("batch") == number).drop("batch")


# The first batch, from an empty ledger, as a DuckDB query.
CONVERSION_UPLOAD_SQL = """
SELECT deal_id, click_id, date
FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY exported_at, click_id, date) AS place
      FROM crm WHERE utm_source = 'adwords' AND deal_id IS NOT NULL AND click_id NOT IN ('', '0'))
WHERE place = 1 AND deal_id NOT IN (SELECT deal_id FROM crm WHERE conversion_sent AND deal_id IS NOT NULL)
"""
