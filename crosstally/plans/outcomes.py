"""Follow deals through the three sources: where they are lost, and what campaigns bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import NOT_SET, report_date, usable_click
from crosstally.functions.sql import PAID_CRM, REPORT_DATE
from crosstally.operators.analytics import ADS_TRIPLE, GA_TRIPLE
from crosstally.operators.crm import SITE_DAY, paid_deals
from crosstally.plans.alerts import breaches
from crosstally.plans.deals import CRM_DEAL_UPSERT_SQL, latest_per_deal
from crosstally.plans.reconcile import RECONCILE_CORRECTED_SQL, reconcile


def breach_breakdown(crm: DataFrame, ga: DataFrame, ads: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """For each site-day outside the ads band, how many of its deals reach each step.

    The steps are nested: a click id, any report row of the deal, one on this site, one on this
    day too. A deal has one row per site-day here, and what the report knows about it is
    reduced to one row per deal, site and day before each join, so no join multiplies rows.
    """
    breaching = breaches(reconcile(crm, ga, ads, mode="corrected"), tolerance).select(*SITE_DAY, "crm_deals", "ads_deals")
    deals = (paid_deals(crm).where(F.col("deal_id").isNotNull())
             .groupBy(*SITE_DAY, "deal_id").agg(F.bool_or(usable_click("click_id")).alias("clicked"))
             .join(breaching.select(*SITE_DAY), SITE_DAY, "left_semi"))
    seen = ga.select(F.col("eventAction").alias("deal_id"), "hostname", report_date("date").alias("date"))
    for step, keys in (("tracked", ["deal_id"]), ("on_site", ["deal_id", "hostname"]), ("on_day", ["deal_id", *SITE_DAY])):
        deals = deals.join(seen.select(*keys).distinct().withColumn(step, F.lit(True)), keys, "left")
    steps, reached, counts = ["clicked", "tracked", "on_site", "on_day"], F.lit(True), []
    for step in steps:
        reached = reached & F.coalesce(F.col(step), F.lit(False))
        counts.append(F.count_if(reached).alias(step))
    funnel = deals.groupBy(*SITE_DAY).agg(F.count(F.lit(1)).alias("deals"), *counts)
    return breaching.join(funnel, SITE_DAY, "left").select(
        *SITE_DAY, "crm_deals", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("deals", *steps)), "ads_deals")


def campaign_outcomes(ads: DataFrame, ga: DataFrame, crm: DataFrame) -> DataFrame:
    """Per campaign and month, credited conversions against deals tracked, found in the CRM, won and lost.

    A deal counts once per campaign, in the month in which that campaign first brought it.
    """
    campaign = ADS_TRIPLE[:2]
    month = lambda day: F.trunc(day, "month").alias("month")
    credited = ads.groupBy(*campaign, month("date")).agg(F.sum(F.coalesce("conversions", F.lit(0.0))).alias("conversions"))
    known = (F.col(GA_TRIPLE[0]) != NOT_SET) & (F.col(GA_TRIPLE[1]) != NOT_SET)
    first = (ga.where(known).select(*(F.col(g).alias(a) for g, a in zip(GA_TRIPLE, campaign)), F.col("eventAction").alias("deal_id"), report_date("date").alias("date"))
             .where("date is not null").groupBy(*campaign, "deal_id").agg(F.min("date").alias("date")))
    stages = latest_per_deal(crm).select("deal_id", "current_stage", F.lit(True).alias("found"))
    counts = {"tracked_deals": F.count(F.lit(1)), "crm_deals": F.count("found"),
              "won_deals": F.count_if(F.col("current_stage") == "WON"), "lost_deals": F.count_if(F.col("current_stage") == "LOSE")}
    tracked = (first.join(stages, "deal_id", "left").groupBy(*campaign, month("date"))
               .agg(*(c.alias(name) for name, c in counts.items())))
    return credited.join(tracked, [*campaign, "month"], "full").select(
        *campaign, "month", F.coalesce("conversions", F.lit(0.0)).alias("conversions"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts))


# Lost deals per step of the breaching site-days, as a DuckDB query.
BREACH_BREAKDOWN_SQL = f"""
WITH b AS (SELECT * FROM ({RECONCILE_CORRECTED_SQL})
           WHERE abs(TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE)) > 10 OR (ads_vs_crm IS NULL AND crm_deals = 0 AND ads_deals > 0)),
g AS (SELECT eventAction, hostname AS h, {REPORT_DATE} AS d FROM google_analytics),
c AS (SELECT DISTINCT hostname, date, deal_id, bool_or(click_id NOT IN ('', '0') AND click_id IS NOT NULL) OVER (PARTITION BY hostname, date, deal_id) AS clicked
      FROM {PAID_CRM} WHERE deal_id IS NOT NULL),
f AS (SELECT *, clicked AND EXISTS (FROM g WHERE eventAction = deal_id) AS tracked,
             clicked AND EXISTS (FROM g WHERE eventAction = deal_id AND h = hostname) AS on_site,
             clicked AND EXISTS (FROM g WHERE eventAction = deal_id AND h = hostname AND d = date) AS on_day FROM c)
SELECT b.hostname, b.date, any_value(b.crm_deals), count(deal_id), count(*) FILTER (clicked), count(*) FILTER (tracked), count(*) FILTER (on_site), count(*) FILTER (on_day), any_value(b.ads_deals)
FROM b LEFT JOIN f ON f.hostname = b.hostname AND f.date = b.date GROUP BY b.hostname, b.date
"""

# Campaign results per month, as a DuckDB query.
CAMPAIGN_OUTCOMES_SQL = f"""
WITH a AS (SELECT external_customer_id AS c, campaign_id AS p, date_trunc('month', date)::DATE AS m, sum(coalesce(conversions, 0)) AS n
           FROM google_ads GROUP BY ALL),
f AS (SELECT adwordsCustomerID AS c, adwordsCampaignID AS p, eventAction, date_trunc('month', min(d))::DATE AS m
      FROM (SELECT *, {REPORT_DATE} AS d FROM google_analytics)
      WHERE d IS NOT NULL AND adwordsCustomerID <> '(not set)' AND adwordsCampaignID <> '(not set)' GROUP BY ALL),
t AS (SELECT c, p, m, count(*) AS tracked, count(deal_id) AS found, count_if(current_stage = 'WON') AS won, count_if(current_stage = 'LOSE') AS lost
      FROM f LEFT JOIN ({CRM_DEAL_UPSERT_SQL}) ON deal_id = eventAction GROUP BY ALL)
SELECT c, p, m, coalesce(n, 0), coalesce(tracked, 0), coalesce(found, 0), coalesce(won, 0), coalesce(lost, 0) FROM a FULL JOIN t USING (c, p, m)
"""
