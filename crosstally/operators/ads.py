"""Operators that tie ad-platform conversions to sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import ad_key
from crosstally.operators.analytics import ADS_TRIPLE, key_host_rows, triple_hosts


def site_day_ads_glued(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Ad conversions per site and day through the glued-key join.

    Each ad row counts once per report row of any date with an equal glued
    key (NULL keys matching each other) and takes that row's host. Instead
    of expanding ad rows by the match count, the report is first reduced to
    ``(ad_key, hostname, n)`` and each ad row's conversions are weighted by
    ``n``: the same totals with one join row per (ad row, host).
    Unmatched rows keep a NULL host and so never reach a CRM site-day.
    Ad rows are first summed per (day, key), so a busy ad group arrives at
    the join as one row per day, however many rows it has.
    """
    hosts = key_host_rows(ga)
    keyed = (ads.groupBy("date", ad_key(*ADS_TRIPLE).alias("ad_key"))
             .agg(F.sum(F.coalesce("conversions", F.lit(0.0))).alias("conversions")))
    joined = keyed.join(hosts, keyed["ad_key"].eqNullSafe(hosts["ad_key"]), "left")
    return (joined.where(F.col("hostname").isNotNull())
            .groupBy("hostname", "date")
            .agg(F.sum(F.col("conversions") * F.col("n")).alias("ads_deals")))


def attribute(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Every ad row with the one host its ad group leads to (NULL if none).

    The host table has one row per ad group; a plain equi-join on the three
    ids keeps each ad row exactly once and a NULL id matches nothing.
    """
    return ads.join(triple_hosts(ga), ADS_TRIPLE, "left").select(*ads.columns, "hostname")


def site_day_ads(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Ad conversions per site and day with one host per ad group.

    Ad rows are summed per (ad group, day) before the join with the host
    table, so the join sees one row per group and day.
    """
    per_group = (ads.groupBy(*ADS_TRIPLE, "date")
                 .agg(F.sum(F.coalesce("conversions", F.lit(0.0))).alias("conversions")))
    return (per_group.join(triple_hosts(ga), ADS_TRIPLE)
            .groupBy("hostname", "date").agg(F.sum("conversions").alias("ads_deals")))
