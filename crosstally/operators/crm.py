"""Operators over the CRM deal export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import PAID_CHANNEL, url_host

SITE_DAY = ["hostname", "date"]


def with_host(crm: DataFrame) -> DataFrame:
    """Add ``hostname``, the host of the record's landing-page URL."""
    return crm.withColumn("hostname", url_host("url"))


def paid_deals(crm: DataFrame, channel: str = PAID_CHANNEL) -> DataFrame:
    """The CRM set the reconciliation counts: one exact channel, a known host.

    The channel test is exact, as the reconciliation has always done;
    ``channel_mix`` shows what spelling variants it leaves out.
    """
    return with_host(crm.where(F.col("utm_source") == channel)).where(F.col("hostname").isNotNull())


def site_day_deals(crm_set: DataFrame) -> DataFrame:
    """Per site and day: deal ids (not distinct) and records with no click id.

    ``deals_without_gclid`` counts records whose click id is NULL, whatever
    their deal id; '' and '0' count as ids. It is NULL when there are none.
    Both counts come from one aggregate, so the CRM is scanned once.
    """
    return crm_set.groupBy(*SITE_DAY).agg(
        F.count("deal_id").alias("crm_deals"),
        F.nullif(F.count_if(F.col("click_id").isNull()), F.lit(0)).alias("deals_without_gclid"),
    )


def site_day_records(crm_set: DataFrame) -> DataFrame:
    """Records per site and day, repeats and NULL deal ids included."""
    return crm_set.groupBy(*SITE_DAY).agg(F.count(F.lit(1)).alias("rows"))
