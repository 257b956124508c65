"""Reconcile CRM, analytics and ad-platform deal counts per site and day.

The result is the ``statistics`` table: one row per site and day found in
the paid CRM records, with each source's deal count and the gap of the
analytics and ad counts against the CRM, as percent text.

Two attribution modes exist:

* ``legacy`` keeps the numbers the long-standing daily job produces: ads
  of yesterday only, ad rows tied to report rows through the glued id key,
  and one copy of an ad row per matching report row.
* ``corrected`` reads ads of every day, gives each ad group one host and
  matches the three ids exactly; use it for real monitoring.

Plan shape: three independent partial/final aggregates (CRM, report, ads),
then two left joins on the small site-day results. No input table is ever
joined row to row, so the skew of a busy site or ad group stays inside the
map-side partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import (
    PAID_CHANNEL, as_date, date_lit, format_percent, gap_percent,
)
from crosstally.operators import ads as ads_ops
from crosstally.operators import analytics as ga_ops
from crosstally.operators import crm as crm_ops
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import STATISTICS

MODES = ("legacy", "corrected")
STAT_COLUMNS = STATISTICS.fieldNames()


def combine(crm_sd: DataFrame, ga_sd: DataFrame, ads_sd: DataFrame) -> DataFrame:
    """Statistics rows from the three per-site-day aggregates.

    ``crm_sd`` has hostname, date, crm_deals, deals_without_gclid;
    ``ga_sd`` has hostname, date, ga_deals; ``ads_sd`` hostname, date,
    ads_deals. Site-days missing from the CRM side are left out.
    """
    keys = ["hostname", "date"]
    joined = crm_sd.join(ga_sd, keys, "left").join(ads_sd, keys, "left")
    return joined.select(
        "hostname", "date",
        F.col("crm_deals").cast("long").alias("crm_deals"),
        F.coalesce(F.col("ga_deals").cast("long"), F.lit(0).cast("long")).alias("ga_deals"),
        F.coalesce(F.col("ads_deals").cast("double"), F.lit(0.0)).alias("ads_deals"),
        "deals_without_gclid",
    ).select(
        "hostname", "date", "crm_deals", "ga_deals", "ads_deals",
        format_percent(gap_percent("ga_deals", "crm_deals")).alias("ga_vs_crm"),
        format_percent(gap_percent("ads_deals", "crm_deals")).alias("ads_vs_crm"),
        F.col("deals_without_gclid").cast("long").alias("deals_without_gclid"),
    )


def reconcile(crm: DataFrame, ga: DataFrame, ads: DataFrame, as_of: dt.date | str | None = None,
              channel: str = PAID_CHANNEL, mode: str = "legacy") -> DataFrame:
    """The statistics table as a DataFrame (not yet written).

    ``as_of`` is the run date; legacy mode reads ads of ``as_of - 1``.
    Corrected mode does not depend on it.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    crm_sd = crm_ops.site_day_deals(crm_ops.paid_deals(crm, channel))
    ga_typed = ga_ops.typed_report(ga)
    ga_sd = ga_ops.site_day_events(ga_typed)
    if mode == "legacy":
        if as_of is None:
            raise ValueError("legacy mode needs as_of")
        day = as_date(as_of) - dt.timedelta(days=1)
        ads_sd = ads_ops.site_day_ads_glued(ads.where(F.col("date") == date_lit(day)), ga)
    else:
        ads_sd = ads_ops.site_day_ads(ads, ga)
    return combine(crm_sd, ga_sd, ads_sd)


def as_known_on(crm: DataFrame, ga: DataFrame, ads: DataFrame, day: dt.date) -> DataFrame:
    """Corrected statistics from the CRM records exported by the end of ``day`` (UTC) and the ads of earlier days."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return reconcile(crm.where(F.col("exported_at") < F.lit(end)), ga, ads.where(F.col("date") < date_lit(day)), mode="corrected")


def write_statistics(spark: SparkSession, stats: DataFrame, path: str,
                     partition_by_date: bool = False) -> DataFrame:
    """Replace the statistics table as a whole and return it as stored."""
    sink.replace_table(stats, path, ["date"] if partition_by_date else None)
    return sink.read_table(spark, path, STATISTICS)


def latest_date(df: DataFrame, column: str = "date") -> dt.date | None:
    """The largest date of a table: one tiny aggregate, one value to the driver."""
    return df.agg(F.max(column)).first()[0]


def default_as_of(crm: DataFrame) -> dt.date:
    """The run date after the last day of the CRM export."""
    last = latest_date(crm)
    if last is None:
        raise ValueError("the CRM export is empty; pass as_of explicitly")
    return last + dt.timedelta(days=1)


# The reconciliation as a DuckDB query over the raw tables, with the default
# run date (the day after the last CRM date). It expands the glued-key join
# row by row, so it checks the weighted join of the Spark plan.
# LEGACY_PARTS_SQL defines its per-site-day parts crm_sd, ga_sd and ads_sd.
_CRM_SET_SQL = r"""
crm_set AS (
  SELECT *, nullif(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'),
         '^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS hostname
  FROM crm WHERE utm_source = 'adwords'
), crm_sd AS (
  SELECT hostname, date, count(deal_id) AS crm_deals,
         nullif(count(*) FILTER (WHERE click_id IS NULL), 0) AS deals_without_gclid
  FROM crm_set WHERE hostname IS NOT NULL GROUP BY hostname, date
), ga AS (
  SELECT *, coalesce(try_strptime(date, '%Y%m%d'), try_strptime(date, '%Y-%m-%d'))::DATE AS d,
         CAST(totalEvents AS BIGINT) AS ev
  FROM google_analytics
), ga_sd AS (
  SELECT hostname, d AS date, CAST(sum(ev) AS BIGINT) AS ga_deals FROM ga GROUP BY hostname, d
)"""

_STATS_SELECT_SQL = """
SELECT c.hostname, c.date, c.crm_deals, coalesce(g.ga_deals, 0) AS ga_deals,
       CAST(coalesce(a.ads_deals, 0) AS DOUBLE) AS ads_deals,
       CASE WHEN c.crm_deals <> 0 THEN printf('%.1f%%',
            round_even((100 - coalesce(g.ga_deals, 0) / c.crm_deals * 100) * 10, 0) / 10 + 0.0) END AS ga_vs_crm,
       CASE WHEN c.crm_deals <> 0 THEN printf('%.1f%%',
            round_even((100 - coalesce(a.ads_deals, 0) / c.crm_deals * 100) * 10, 0) / 10 + 0.0) END AS ads_vs_crm,
       c.deals_without_gclid
FROM crm_sd c
LEFT JOIN ga_sd g ON g.hostname = c.hostname AND g.date = c.date
LEFT JOIN ads_sd a ON a.hostname = c.hostname AND a.date = c.date
"""

LEGACY_PARTS_SQL = "WITH " + _CRM_SET_SQL + """, ads_day AS (
  SELECT a.date, coalesce(a.conversions, 0) AS conv,
         external_customer_id || campaign_id || ad_group_id AS ad_key
  FROM google_ads a WHERE a.date = (SELECT max(date) FROM crm)
), ads_sd AS (
  SELECT g.hostname, a.date, sum(a.conv) AS ads_deals
  FROM ads_day a
  JOIN (SELECT hostname, adwordsCustomerID || adwordsCampaignID || adwordsAdGroupID AS ad_key FROM ga) g
    ON a.ad_key IS NOT DISTINCT FROM g.ad_key
  WHERE g.hostname IS NOT NULL GROUP BY g.hostname, a.date
)"""

RECONCILE_SQL = LEGACY_PARTS_SQL + _STATS_SELECT_SQL

RECONCILE_CORRECTED_SQL = "WITH " + _CRM_SET_SQL + """, host_counts AS (
  SELECT adwordsCustomerID AS c, adwordsCampaignID AS p, adwordsAdGroupID AS g, hostname, count(*) AS n
  FROM google_analytics
  WHERE hostname IS NOT NULL AND adwordsCustomerID IS NOT NULL
    AND adwordsCampaignID IS NOT NULL AND adwordsAdGroupID IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY c, p, g ORDER BY n DESC, hostname) AS r FROM host_counts
), ads_sd AS (
  SELECT h.hostname, a.date, sum(coalesce(a.conversions, 0)) AS ads_deals
  FROM google_ads a JOIN ranked h
    ON h.r = 1 AND a.external_customer_id = h.c AND a.campaign_id = h.p AND a.ad_group_id = h.g
  GROUP BY h.hostname, a.date
)""" + _STATS_SELECT_SQL
