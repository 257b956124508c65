"""Views on the reconciliation: full coverage, time aggregates, rankings,
streaks, deal-level matching, history rebuilds and incremental upkeep.

Most start from the corrected statistics, which are small (one row per site
and day) next to the inputs; windows over them are partitioned by site, so
one partition holds one site's days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crosstally.functions import sql
from crosstally.functions.expressions import (
    PAID_CHANNEL, as_date, compact_date, date_lit, format_percent, gap_percent, ratio_percent, report_date,
    url_host, usable_click,
)
from crosstally.operators import ads as ads_ops
from crosstally.operators import analytics as ga_ops
from crosstally.operators import crm as crm_ops
from crosstally.operators.ranking import global_rank
from crosstally.operators import series
from crosstally.operators.series import with_previous
from crosstally.plans import alerts
from crosstally.plans.crm_reports import missing_click_counts
from crosstally.plans.reconcile import RECONCILE_CORRECTED_SQL, RECONCILE_SQL, combine, reconcile
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import STATISTICS

KEYS = ["hostname", "date"]
MEASURES = ["crm_deals", "ga_deals", "ads_deals"]


def corrected(crm: DataFrame, ga: DataFrame, ads: DataFrame) -> DataFrame:
    return reconcile(crm, ga, ads, mode="corrected")


def full_outer(crm: DataFrame, ga: DataFrame, ads: DataFrame) -> DataFrame:
    """Corrected comparison over every site-day any source has.

    The three per-site-day aggregates are stacked and merged by one more
    aggregate, so site-days missing from a source get 0 without a chain of
    full outer joins.
    """
    crm_sd = crm_ops.site_day_deals(crm_ops.paid_deals(crm))
    ga_sd = ga_ops.site_day_events(ga_ops.typed_report(ga)).where(
        F.col("hostname").isNotNull() & F.col("date").isNotNull())
    ads_sd = ads_ops.site_day_ads(ads, ga)
    zero_l, zero_d, no = F.lit(0).cast("long"), F.lit(0.0), F.lit(False)
    stacked = (
        crm_sd.select(*KEYS, "crm_deals", zero_l.alias("ga_deals"), zero_d.alias("ads_deals"),
                      F.lit(True).alias("in_crm"), no.alias("in_ga"), no.alias("in_ads"))
        .unionByName(ga_sd.select(*KEYS, zero_l.alias("crm_deals"), "ga_deals", zero_d.alias("ads_deals"),
                                  no.alias("in_crm"), F.lit(True).alias("in_ga"), no.alias("in_ads")))
        .unionByName(ads_sd.select(*KEYS, zero_l.alias("crm_deals"), zero_l.alias("ga_deals"), "ads_deals",
                                   no.alias("in_crm"), no.alias("in_ga"), F.lit(True).alias("in_ads"))))
    merged = stacked.groupBy(*KEYS).agg(
        F.sum("crm_deals").cast("long").alias("crm_deals"), F.sum("ga_deals").cast("long").alias("ga_deals"),
        F.sum("ads_deals").alias("ads_deals"), F.max("in_crm").alias("in_crm"),
        F.max("in_ga").alias("in_ga"), F.max("in_ads").alias("in_ads"))
    return merged.select(
        *KEYS, *MEASURES,
        format_percent(gap_percent("ga_deals", "crm_deals")).alias("ga_vs_crm"),
        format_percent(gap_percent("ads_deals", "crm_deals")).alias("ads_vs_crm"),
        "in_crm", "in_ga", "in_ads")


def weekly(full: DataFrame) -> DataFrame:
    """Weekly (Monday-start) per-site sums with the ads gap on the sums."""
    return (full.groupBy("hostname", F.date_trunc("week", "date").cast("date").alias("week_start"))
            .agg(F.sum("crm_deals").cast("long").alias("crm_deals"),
                 F.sum("ga_deals").cast("long").alias("ga_deals"),
                 F.sum("ads_deals").alias("ads_deals"))
            .withColumn("ads_vs_crm", gap_percent("ads_deals", "crm_deals")))


def rollup(stats: DataFrame) -> DataFrame:
    """Sums at site-day, site and all-site level in one rollup aggregate."""
    level = (F.when(F.grouping_id() == 0, "site_day").when(F.grouping_id() == 1, "site")
             .otherwise("all"))
    return (stats.rollup("hostname", "date")
            .agg(level.alias("level"), F.sum("crm_deals").cast("long").alias("crm_deals"),
                 F.sum("ga_deals").cast("long").alias("ga_deals"), F.sum("ads_deals").alias("ads_deals"))
            .select("level", "hostname", "date", *MEASURES))


def rankings(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """Each measure's site-days ranked by value, highest first, ties by host and date."""
    long_form = stats.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES
    ])).alias("m")).select("m.measure", *KEYS, "m.value")
    ranked = global_rank(spark, long_form, "measure",
                         [F.desc("value"), F.asc("hostname"), F.asc("date")])
    return ranked.select("measure", *KEYS, "value", "rank")


def breach_streaks(stats: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Maximal runs of consecutive breaching days per site (gaps and islands)."""
    breached = stats.where(alerts.breach_flag(stats, tolerance)).select(*KEYS)
    w = W.partitionBy("hostname").orderBy("date")
    islands = breached.withColumn("island", F.date_sub("date", F.row_number().over(w).cast("int")))
    return (islands.groupBy("hostname", "island")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("island"))


def rolling_gap(stats: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day CRM and ads sums per site with the gap on them."""
    w = (W.partitionBy("hostname").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    rolled = stats.select(*KEYS, F.sum("crm_deals").over(w).cast("long").alias("crm_7d"),
                          F.sum("ads_deals").over(w).alias("ads_7d"))
    return rolled.withColumn("ads_vs_crm_7d", gap_percent("ads_7d", "crm_7d"))


def site_day_health(crm: DataFrame, ga: DataFrame, ads: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Corrected comparison, breach flag, day-over-day CRM ratio and missing-click share."""
    stats = corrected(crm, ga, ads)
    clicks = missing_click_counts(crm_ops.paid_deals(crm))
    # The day before comes from a window over one row per site and day, not from another scan.
    before = F.lag(F.struct("date", "rows")).over(W.partitionBy("hostname").orderBy("date"))
    clicks = clicks.withColumn("before", before).withColumn(
        "prev_rows", F.when(F.col("before.date") == F.date_sub("date", 1), F.col("before.rows")))
    return (stats.join(clicks, KEYS, "left")
            .select(*KEYS, "crm_deals", "ads_vs_crm",
                    alerts.breach_flag(stats, tolerance).alias("breach"),
                    ratio_percent("rows", "prev_rows").alias("crm_ratio"), "share_missing"))


def calibration(stats: DataFrame) -> DataFrame:
    """Per site: CRM deals per ad conversion, as a least-squares slope through 0."""
    den = F.sum(F.col("ads_deals") * F.col("ads_deals"))
    return stats.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(den != 0, F.sum(F.col("ads_deals") * F.col("crm_deals")) / den).alias("factor"))


def deal_level_match(crm: DataFrame, ga: DataFrame, channel: str = PAID_CHANNEL) -> DataFrame:
    """Per date: paid CRM deals and analytics deals, matched by deal number."""
    crm_d = (crm.where((F.col("utm_source") == channel) & F.col("deal_id").isNotNull())
             .groupBy(F.col("deal_id").alias("deal")).agg(F.min("date").alias("crm_date")))
    ga_d = (ga.where(F.col("eventAction").isNotNull())
            .groupBy(F.col("eventAction").alias("deal")).agg(F.min(report_date("date")).alias("ga_date")))
    both = (crm_d.withColumn("in_crm", F.lit(True)).join(ga_d.withColumn("in_ga", F.lit(True)), "deal", "full")
            .fillna(False, ["in_crm", "in_ga"]))
    # A deal counts on its CRM date and on its analytics date.
    sides = both.select("in_crm", "in_ga", F.explode(F.array(
        F.struct(F.lit("crm").alias("side"), F.col("crm_date").alias("date")),
        F.struct(F.lit("ga").alias("side"), F.col("ga_date").alias("date")))).alias("s")).select("in_crm", "in_ga", "s.*")
    crm_deal = (F.col("side") == "crm") & F.col("in_crm")
    ga_deal = (F.col("side") == "ga") & F.col("in_ga") & F.col("date").isNotNull()
    return sides.where(crm_deal | ga_deal).groupBy("date").agg(
        F.count_if(crm_deal).alias("crm_deals"), F.count_if(crm_deal & F.col("in_ga")).alias("matched"),
        F.count_if(crm_deal & ~F.col("in_ga")).alias("crm_only"),
        F.count_if(ga_deal).alias("ga_deals"), F.count_if(ga_deal & ~F.col("in_crm")).alias("ga_only"))


def unmatched_crm_deals(crm: DataFrame, ga: DataFrame, channel: str = PAID_CHANNEL) -> DataFrame:
    """Paid deals with a click id whose number analytics never recorded."""
    rows = crm.where((F.col("utm_source") == channel) & F.col("deal_id").isNotNull()
                     & usable_click("click_id"))
    deals = rows.groupBy("deal_id").agg(F.min("date").alias("date"),
                                        F.min(url_host("url")).alias("hostname"))
    seen = ga.where(F.col("eventAction").isNotNull()).select(F.col("eventAction").alias("deal_id")).distinct()
    return deals.join(seen, "deal_id", "left_anti")


def backfill_statistics(crm: DataFrame, ga: DataFrame, ads: DataFrame, first: dt.date | str,
                        last: dt.date | str, channel: str = PAID_CHANNEL) -> DataFrame:
    """The legacy statistics of each run date d+1, keeping day d, for d in [first, last].

    A run for d+1 takes ads of day d only, and ads rows are attributed to
    their own date, so the rows of day d depend on day d's ads alone. All
    runs therefore fold into one job: ads of the whole range, one glued-key
    attribution, one combine, rows of the range kept.
    """
    first, last = as_date(first), as_date(last)
    in_range = F.col("date").between(date_lit(first), date_lit(last))
    crm_sd = crm_ops.site_day_deals(crm_ops.paid_deals(crm.where(in_range), channel))
    ga_sd = ga_ops.site_day_events(ga_ops.typed_report(ga)).where(in_range)
    ads_sd = ads_ops.site_day_ads_glued(ads.where(in_range), ga)
    return combine(crm_sd, ga_sd, ads_sd)


def default_cutoffs(crm: DataFrame, days: int = 14) -> tuple[dt.datetime, dt.datetime]:
    """Export cutoffs for a late-record review: the start of the last CRM day, and ``days`` later."""
    last = crm.agg(F.max("date")).first()[0]
    start = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=days)


def restatements(crm: DataFrame, cutoff1: dt.datetime, cutoff2: dt.datetime,
                 channel: str = PAID_CHANNEL) -> DataFrame:
    """Site-days whose CRM deal count changed between two export cutoffs (one scan)."""
    paid = crm_ops.paid_deals(crm.where(F.col("exported_at") < F.lit(cutoff2)), channel)
    before = F.count(F.when(F.col("exported_at") < F.lit(cutoff1), F.col("deal_id")))
    return (paid.groupBy(*KEYS).agg(before.alias("crm_deals_before"),
                                    F.count("deal_id").alias("crm_deals_after"))
            .where(F.col("crm_deals_before") != F.col("crm_deals_after")))


def incremental_update(spark: SparkSession, crm: DataFrame, ga: DataFrame, ads: DataFrame,
                       cutoff1: dt.datetime, cutoff2: dt.datetime, stats_path: str,
                       state_path: str) -> DataFrame:
    """Bring corrected statistics from export cutoff1 up to cutoff2.

    The first run builds the table from records exported before cutoff1.
    Later runs recompute only the site-days touched by records exported in
    [reached, cutoff2) and replace those dates' partitions, after staging
    the merged rows in a checkpoint so the table is never read while it is
    overwritten. The cutoff reached is stored last, so a crash before it
    repeats the same idempotent merge and a rerun with the same cutoff does
    nothing.
    """
    reached = _read_cutoff(spark, state_path)
    if reached is None:
        base = corrected(crm.where(F.col("exported_at") < F.lit(cutoff1)), ga, ads)
        sink.replace_table(base, stats_path, ["date"])
        _write_cutoff(spark, state_path, cutoff1)
        reached = cutoff1
    if reached < cutoff2:
        new = crm.where((F.col("exported_at") >= F.lit(reached)) & (F.col("exported_at") < F.lit(cutoff2)))
        touched = crm_ops.paid_deals(new).select(*KEYS).distinct().checkpoint(eager=True)
        upto = sink.in_partitions(crm.where(F.col("exported_at") < F.lit(cutoff2)), "date", touched)
        crm_sd = crm_ops.site_day_deals(crm_ops.paid_deals(upto)).join(touched, KEYS, "left_semi")
        report = sink.in_partitions(ga_ops.typed_report(ga), "date", touched)
        fresh = combine(crm_sd, ga_ops.site_day_events(report),
                        ads_ops.site_day_ads(sink.in_partitions(ads, "date", touched), ga))
        current = sink.in_partitions(sink.read_table(spark, stats_path, STATISTICS), "date", touched)
        kept = current.join(touched, KEYS, "left_anti")
        merged = kept.unionByName(fresh).checkpoint(eager=True)
        sink.replace_partitions(spark, merged, stats_path, ["date"])
        _write_cutoff(spark, state_path, cutoff2)
    return sink.read_table(spark, stats_path, STATISTICS)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _read_cutoff(spark: SparkSession, path: str) -> dt.datetime | None:
    """The stored cutoff, kept as UTC microseconds so no local time zone applies."""
    if sink.existing_schema(spark, path) is None:
        return None
    micros = spark.read.parquet(path).agg(F.max("cutoff_us")).first()[0]
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)


def _write_cutoff(spark: SparkSession, path: str, cutoff: dt.datetime) -> None:
    micros = (cutoff - _EPOCH) // dt.timedelta(microseconds=1)
    spark.createDataFrame([(micros,)], "cutoff_us long").write.mode("overwrite").parquet(path)


def feed_volumes(crm: DataFrame, ads: DataFrame, ga: DataFrame, hits: DataFrame,
                 min_pct: float = 70.0) -> DataFrame:
    """Daily rows of each feed over its own calendar, with day-over-day ratio and alert."""
    counts = (crm.groupBy("date").count().withColumn("feed", F.lit("crm"))
              .unionByName(ads.groupBy("date").count().withColumn("feed", F.lit("google_ads")))
              .unionByName(ga.select(report_date("date").alias("date")).where(F.col("date").isNotNull())
                           .groupBy("date").count().withColumn("feed", F.lit("google_analytics")))
              .unionByName(hits.select(compact_date("date").alias("date")).where(F.col("date").isNotNull())
                           .groupBy("date").count().withColumn("feed", F.lit("hits")))
              .withColumnRenamed("count", "rows"))
    spans = counts.groupBy("feed").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    grid = spans.select("feed", F.explode(F.sequence("first", "last")).alias("date"))
    filled = series.zero_filled(counts, grid, ["feed", "date"])
    out = with_previous(filled, ["feed"])
    ratio = ratio_percent("rows", "previous_rows")
    return out.select("feed", "date", "rows", "previous_rows", ratio.alias("ratio"),
                      F.coalesce(ratio < min_pct, F.lit(False)).alias("alert"))


_CORRECTED = "(" + RECONCILE_CORRECTED_SQL + ")"

ADS_CRM_CALIBRATION_SQL = """
SELECT hostname, count(*) AS days,
       CASE WHEN sum(ads_deals * ads_deals) <> 0 THEN sum(ads_deals * crm_deals) / sum(ads_deals * ads_deals) END AS factor
FROM """ + _CORRECTED + """ s GROUP BY hostname
"""

RECONCILE_ROLLUP_SQL = """
SELECT CASE WHEN GROUPING(hostname) = 0 AND GROUPING(date) = 0 THEN 'site_day'
            WHEN GROUPING(hostname) = 0 THEN 'site' ELSE 'all' END AS level,
       hostname, date, CAST(sum(crm_deals) AS BIGINT) AS crm_deals, CAST(sum(ga_deals) AS BIGINT) AS ga_deals,
       sum(ads_deals) AS ads_deals
FROM """ + _CORRECTED + """ s GROUP BY ROLLUP (hostname, date)
"""

ROLLING_GAP_SQL = """
WITH r AS (
  SELECT hostname, date,
         sum(crm_deals) OVER (PARTITION BY hostname ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS c7,
         sum(ads_deals) OVER (PARTITION BY hostname ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS a7
  FROM """ + _CORRECTED + """ s
)
SELECT hostname, date, CAST(c7 AS BIGINT) AS crm_7d, a7 AS ads_7d,
       CASE WHEN c7 <> 0 THEN round_even((100 - a7 / c7 * 100) * 10, 0) / 10 END AS ads_vs_crm_7d
FROM r
"""

_BREACH = """((NOT isnan(TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE))
        AND abs(TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE)) > 10)
     OR (ads_vs_crm IS NULL AND crm_deals = 0 AND ads_deals > 0))"""

DISCREPANCY_STREAKS_SQL = """
WITH b AS (SELECT hostname, date FROM """ + _CORRECTED + """ s WHERE """ + _BREACH + """),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY hostname ORDER BY date) AS INTEGER) AS island FROM b)
SELECT hostname, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM i GROUP BY hostname, island
"""

SITE_DAY_HEALTH_SQL = """
WITH s AS """ + _CORRECTED + """,
c AS (SELECT hostname, date, count(*) AS rows,
             (count(*) FILTER (WHERE click_id IS NULL)
              + count(*) FILTER (WHERE regexp_replace(click_id, '^\\s+|\\s+$', '', 'g') IN ('', '0'))) / count(*) AS share_missing
      FROM """ + sql.PAID_CRM + """ GROUP BY hostname, date)
SELECT s.hostname, s.date, s.crm_deals, s.ads_vs_crm, coalesce(""" + _BREACH + """, false) AS breach,
       CASE WHEN p.rows > 0 THEN round(c.rows / p.rows * 100, 1) END AS crm_ratio, c.share_missing
FROM s LEFT JOIN c ON c.hostname = s.hostname AND c.date = s.date
LEFT JOIN c p ON p.hostname = s.hostname AND p.date = s.date - 1
"""

SITE_DAY_RANKINGS_SQL = """
WITH s AS """ + _CORRECTED + """,
l AS (SELECT 'crm_deals' AS measure, hostname, date, CAST(crm_deals AS DOUBLE) AS value FROM s
      UNION ALL SELECT 'ga_deals', hostname, date, CAST(ga_deals AS DOUBLE) FROM s
      UNION ALL SELECT 'ads_deals', hostname, date, ads_deals FROM s)
SELECT measure, hostname, date, value,
       row_number() OVER (PARTITION BY measure ORDER BY value DESC, hostname, date) AS rank
FROM l
"""

_FULL_OUTER = """
WITH c AS (SELECT hostname, date, count(deal_id) AS crm_deals FROM """ + sql.PAID_CRM + """ GROUP BY ALL),
g AS (SELECT hostname, """ + sql.REPORT_DATE + """ AS date, CAST(sum(CAST(totalEvents AS BIGINT)) AS BIGINT) AS ga_deals
      FROM google_analytics GROUP BY ALL),
g2 AS (SELECT * FROM g WHERE hostname IS NOT NULL AND date IS NOT NULL),
hc AS (SELECT adwordsCustomerID AS c, adwordsCampaignID AS p, adwordsAdGroupID AS g, hostname, count(*) AS n
       FROM google_analytics WHERE hostname IS NOT NULL AND adwordsCustomerID IS NOT NULL
         AND adwordsCampaignID IS NOT NULL AND adwordsAdGroupID IS NOT NULL GROUP BY ALL),
best AS (SELECT c, p, g, arg_min(hostname, (-n, hostname)) AS hostname FROM hc GROUP BY c, p, g),
a AS (SELECT b.hostname, x.date, sum(coalesce(x.conversions, 0)) AS ads_deals FROM google_ads x
      JOIN best b ON x.external_customer_id = b.c AND x.campaign_id = b.p AND x.ad_group_id = b.g GROUP BY ALL),
k AS (SELECT hostname, date FROM c UNION SELECT hostname, date FROM g2 UNION SELECT hostname, date FROM a),
f AS (
  SELECT k.hostname, k.date, coalesce(c.crm_deals, 0) AS crm_deals, coalesce(g2.ga_deals, 0) AS ga_deals,
         CAST(coalesce(a.ads_deals, 0) AS DOUBLE) AS ads_deals,
         c.hostname IS NOT NULL AS in_crm, g2.hostname IS NOT NULL AS in_ga, a.hostname IS NOT NULL AS in_ads
  FROM k LEFT JOIN c ON c.hostname = k.hostname AND c.date = k.date
  LEFT JOIN g2 ON g2.hostname = k.hostname AND g2.date = k.date
  LEFT JOIN a ON a.hostname = k.hostname AND a.date = k.date
)"""

RECONCILE_FULL_OUTER_SQL = _FULL_OUTER + """
SELECT hostname, date, crm_deals, ga_deals, ads_deals,
       CASE WHEN crm_deals <> 0 THEN printf('%.1f%%', round_even((100 - ga_deals / crm_deals * 100) * 10, 0) / 10 + 0.0) END AS ga_vs_crm,
       CASE WHEN crm_deals <> 0 THEN printf('%.1f%%', round_even((100 - ads_deals / crm_deals * 100) * 10, 0) / 10 + 0.0) END AS ads_vs_crm,
       in_crm, in_ga, in_ads
FROM f
"""

WEEKLY_RECONCILE_SQL = _FULL_OUTER + """
SELECT hostname, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(crm_deals) AS BIGINT) AS crm_deals,
       CAST(sum(ga_deals) AS BIGINT) AS ga_deals, sum(ads_deals) AS ads_deals,
       CASE WHEN sum(crm_deals) <> 0 THEN round_even((100 - sum(ads_deals) / sum(crm_deals) * 100) * 10, 0) / 10 END AS ads_vs_crm
FROM f GROUP BY ALL
"""

DEAL_LEVEL_MATCH_SQL = """
WITH c AS (SELECT deal_id AS deal, min(date) AS d FROM crm WHERE utm_source = 'adwords' AND deal_id IS NOT NULL GROUP BY 1),
g AS (SELECT eventAction AS deal, min(""" + sql.REPORT_DATE + """) AS d FROM google_analytics
      WHERE eventAction IS NOT NULL GROUP BY 1),
cs AS (SELECT d AS date, count(*) AS crm_deals, count(*) FILTER (WHERE deal IN (SELECT deal FROM g)) AS matched FROM c GROUP BY 1),
gs AS (SELECT d AS date, count(*) AS ga_deals, count(*) FILTER (WHERE deal NOT IN (SELECT deal FROM c)) AS ga_only
       FROM g WHERE d IS NOT NULL GROUP BY 1)
SELECT coalesce(cs.date, gs.date) AS date, coalesce(crm_deals, 0) AS crm_deals, coalesce(matched, 0) AS matched,
       coalesce(crm_deals, 0) - coalesce(matched, 0) AS crm_only, coalesce(ga_deals, 0) AS ga_deals,
       coalesce(ga_only, 0) AS ga_only
FROM cs FULL JOIN gs ON cs.date = gs.date
"""

UNMATCHED_CRM_DEALS_SQL = """
SELECT deal_id, min(date) AS date, min(hostname) AS hostname
FROM """ + sql.HOSTED_CRM + """ x
WHERE utm_source = 'adwords' AND deal_id IS NOT NULL AND click_id IS NOT NULL AND click_id NOT IN ('', '0')
  AND deal_id NOT IN (SELECT eventAction FROM google_analytics WHERE eventAction IS NOT NULL)
GROUP BY deal_id
"""

FEED_VOLUME_MONITOR_SQL = """
WITH c AS (
  SELECT 'crm' AS feed, date, count(*) AS n FROM crm GROUP BY ALL
  UNION ALL SELECT 'google_ads', date, count(*) FROM google_ads GROUP BY ALL
  UNION ALL SELECT 'google_analytics', d, count(*) FROM (SELECT """ + sql.REPORT_DATE + """ AS d FROM google_analytics)
            WHERE d IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'hits', d, count(*) FROM (SELECT try_strptime(date, '%Y%m%d')::DATE AS d FROM hits
            WHERE regexp_full_match(date, '[0-9]{8}')) WHERE d IS NOT NULL GROUP BY ALL
), s AS (SELECT feed, min(date) AS f, max(date) AS l FROM c GROUP BY feed),
grid AS (SELECT feed, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
x AS (SELECT g.feed, g.date, coalesce(c.n, 0) AS rows, coalesce(p.n, 0) AS previous_rows
      FROM grid g LEFT JOIN c ON c.feed = g.feed AND c.date = g.date
      LEFT JOIN c p ON p.feed = g.feed AND p.date = g.date - 1)
SELECT feed, date, rows, previous_rows,
       CASE WHEN previous_rows <> 0 THEN round(rows / previous_rows * 100, 1) END AS ratio,
       coalesce(CASE WHEN previous_rows <> 0 THEN round(rows / previous_rows * 100, 1) END < 70, false) AS alert
FROM x
"""

_C1 = "(SELECT CAST(max(date) AS TIMESTAMP) FROM crm)"
_C2 = "(SELECT CAST(max(date) AS TIMESTAMP) + INTERVAL 14 DAY FROM crm)"

STATISTICS_RESTATEMENTS_SQL = """
SELECT hostname, date, count(deal_id) FILTER (WHERE timezone('UTC', exported_at) < """ + _C1 + """) AS crm_deals_before,
       count(deal_id) AS crm_deals_after
FROM """ + sql.PAID_CRM + """ p
WHERE timezone('UTC', exported_at) < """ + _C2 + """
GROUP BY hostname, date
HAVING count(deal_id) FILTER (WHERE timezone('UTC', exported_at) < """ + _C1 + """) <> count(deal_id)
"""

RECONCILE_INCREMENTAL_SQL = RECONCILE_CORRECTED_SQL.replace(
    "FROM crm WHERE utm_source = 'adwords'",
    "FROM (SELECT * FROM crm WHERE timezone('UTC', exported_at) < " + _C2 + ") WHERE utm_source = 'adwords'")

# Rows of each run date d + 1 that are dated d, for every CRM date d, as a DuckDB query.
RECONCILE_BACKFILL_SQL = RECONCILE_SQL.replace(
    "FROM google_ads a WHERE a.date = (SELECT max(date) FROM crm)",
    "FROM google_ads a WHERE a.date BETWEEN (SELECT min(date) FROM crm) AND (SELECT max(date) FROM crm)")
