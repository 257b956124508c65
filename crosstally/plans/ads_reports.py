"""Reports over the ad-platform feed, the stored analytics report and raw hits.

They explain where ad conversions go (attribution, fan-out of the glued-key
join, key collisions), check the feeds for repeated rows, and size the hit
stream. Aggregation happens before any join, so joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crosstally.functions import sql
from crosstally.functions.expressions import (
    CONVERSION_CATEGORY, NOT_SET, PAID_MEDIUM, ad_key, compact_date, digits_to_long, is_digits, report_date,
)
from crosstally.operators.ads import attribute
from crosstally.operators.analytics import ADS_TRIPLE, GA_TRIPLE, typed_report
from crosstally.operators.crm import with_host
from crosstally.operators.graph import joined_by_keys
from crosstally.operators.series import with_span
from crosstally.sources.schemas import GOOGLE_ADS, GOOGLE_ANALYTICS_RAW

def _conv():
    return F.coalesce(F.col("conversions"), F.lit(0.0))


def ads_host_attribution(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Every ad row, repeats kept, with the one host its ad group leads to."""
    return attribute(ads, ga)


def join_fanout(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Per glued ad key: ad rows and conversions, matching report rows and hosts.

    ``inflated_conversions`` is what the glued-key join adds up: the
    conversions once per matching report row.
    """
    ads_keys = (ads.select(ad_key(*ADS_TRIPLE).alias("ad_key"), _conv().alias("conversions"))
                .groupBy("ad_key").agg(F.count(F.lit(1)).alias("ads_rows"),
                                       F.sum("conversions").alias("conversions")))
    ga_keys = (ga.select(ad_key(*GA_TRIPLE).alias("ga_key"), "hostname")
               .groupBy("ga_key").agg(F.count(F.lit(1)).alias("analytics_rows"),
                                      F.count_distinct("hostname").alias("hosts")))
    joined = ads_keys.join(ga_keys, ads_keys["ad_key"].eqNullSafe(ga_keys["ga_key"]), "left")
    rows = F.coalesce(F.col("analytics_rows"), F.lit(0)).cast("long")
    return joined.select(
        "ad_key", "ads_rows", "conversions", rows.alias("analytics_rows"),
        F.coalesce(F.col("hosts"), F.lit(0)).cast("long").alias("hosts"),
        F.when(rows == 0, F.col("conversions")).otherwise(F.col("conversions") * rows)
        .alias("inflated_conversions"),
    )


def key_collisions(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Glued keys formed by two or more distinct id triples."""
    t = ["c", "p", "g"]
    ads_t = (ads.select(*[F.col(a).alias(b) for a, b in zip(ADS_TRIPLE, t)])
             .dropna().groupBy(*t).agg(F.count(F.lit(1)).alias("ads_rows")))
    ga_t = (ga.select(*[F.col(a).alias(b) for a, b in zip(GA_TRIPLE, t)])
            .dropna().groupBy(*t).agg(F.count(F.lit(1)).alias("analytics_rows")))
    triples = ads_t.join(ga_t, t, "full")
    return (triples.groupBy(ad_key(*t).alias("ad_key")).agg(
        F.count(F.lit(1)).alias("triples"),
        F.coalesce(F.sum("ads_rows"), F.lit(0)).cast("long").alias("ads_rows"),
        F.coalesce(F.sum("analytics_rows"), F.lit(0)).cast("long").alias("analytics_rows"))
        .where(F.col("triples") >= 2))


def _group_days(ads: DataFrame) -> DataFrame:
    """Rows and conversions per ad group and day: what a join with the groups' sites needs."""
    return ads.groupBy(*ADS_TRIPLE, "date").agg(F.count(F.lit(1)).alias("ads_rows"), F.sum(_conv()).alias("conversions"))


def unattributed(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Per ad date: all conversions and those no site can be tied to."""
    rows = attribute(_group_days(ads), ga)
    lost = F.col("hostname").isNull()
    return rows.groupBy("date").agg(
        F.sum(_conv()).alias("total_conversions"),
        F.sum(F.when(lost, F.col("ads_rows")).otherwise(F.lit(0))).cast("long").alias("unattributed_rows"),
        F.sum(F.when(lost, _conv()).otherwise(F.lit(0.0))).alias("unattributed_conversions"),
    )


def top_ad_groups(ads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ad groups with the most conversions each day (the ranking is the feature)."""
    per_group = ads.groupBy("date", *ADS_TRIPLE).agg(F.sum(_conv()).alias("conversions"))
    w = W.partitionBy("date").orderBy(F.desc("conversions"), *[F.asc_nulls_first(c) for c in ADS_TRIPLE])
    return (per_group.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), *ADS_TRIPLE, "conversions"))


def ads_repeated_rows(ads: DataFrame) -> DataFrame:
    """Per ad date: rows, distinct rows and ad groups with conflicting values."""
    cols = GOOGLE_ADS.fieldNames()
    per_row = ads.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_group = per_row.groupBy("date", *ADS_TRIPLE).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))
    return per_group.groupBy("date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("values").cast("long").alias("distinct_rows"),
        F.count_if(F.col("values") >= 2).alias("conflicting_groups"),
    )


def campaign_site_conversions(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Daily ad rows and conversions per campaign and attributed site."""
    return (attribute(_group_days(ads), ga)
            .groupBy("external_customer_id", "campaign_id", "hostname", "date")
            .agg(F.sum("ads_rows").alias("ads_rows"), F.sum("conversions").alias("conversions")))


def fractional_attribution(ads: DataFrame, ga: DataFrame) -> DataFrame:
    """Each ad group's conversions split over its sites by analytics events.

    Ads are first summed per (ad group, day), so the split multiplies only
    those sums by the few hosts of each group, never raw ad rows. Groups
    with no host or no events go, whole, to a NULL host: totals are kept.
    """
    typed = typed_report(ga).where(F.col("hostname").isNotNull())
    for c in GA_TRIPLE:
        typed = typed.where(F.col(c).isNotNull())
    weights = (typed.groupBy(*GA_TRIPLE, "hostname").agg(F.sum("totalEvents").alias("w"))
               .withColumn("total", F.sum("w").over(W.partitionBy(*GA_TRIPLE)))
               .where(F.col("total") > 0)
               .withColumnsRenamed(dict(zip(GA_TRIPLE, ADS_TRIPLE))))
    per_day = ads.groupBy(*ADS_TRIPLE, "date").agg(F.sum(_conv()).alias("conversions"))
    split = per_day.join(weights, ADS_TRIPLE, "left").select(
        "hostname", "date",
        F.when(F.col("total").isNull(), F.col("conversions"))
        .otherwise(F.col("conversions") * F.col("w") / F.col("total")).alias("conversions"))
    return split.groupBy("hostname", "date").agg(F.sum("conversions").alias("conversions"))


def analytics_repeated_rows(ga: DataFrame) -> DataFrame:
    """Per report date: rows, distinct rows, repeats and the most copies of one row."""
    per_row = ga.groupBy(*GOOGLE_ANALYTICS_RAW.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.withColumn("d", report_date("date")).where(F.col("d").isNotNull())
            .groupBy(F.col("d").alias("date")).agg(
                F.sum("n").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated"),
                F.max("n").cast("long").alias("max_copies")))


def deal_type_mix(ga: DataFrame) -> DataFrame:
    """Analytics conversions per site, day and deal type, over rows that parse."""
    rows = ga.select("hostname", report_date("date").alias("date"), "eventLabel", "eventAction",
                     digits_to_long("totalEvents").alias("ev"))
    return (rows.where(F.col("hostname").isNotNull() & F.col("date").isNotNull() & F.col("ev").isNotNull())
            .groupBy("hostname", "date", "eventLabel").agg(
                F.count(F.lit(1)).alias("rows"), F.sum("ev").cast("long").alias("events"),
                F.count_distinct("eventAction").alias("deals")))


def host_variants(crm: DataFrame, ga: DataFrame, hits: DataFrame) -> DataFrame:
    """Hosts seen in several spellings across the CRM, the report and the hits."""
    def counts(df: DataFrame, source: str) -> DataFrame:
        return (df.where(F.col("hostname").isNotNull()).groupBy(F.col("hostname").alias("raw_host"))
                .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(source)))
    seen = (counts(with_host(crm), "crm").unionByName(counts(ga, "google_analytics"))
            .unionByName(counts(hits, "hits"))
            .withColumn("canonical", F.regexp_replace(F.lower("raw_host"), r"^www\.", "")))
    split = (seen.groupBy("canonical").agg(F.count_distinct("raw_host").alias("spellings"))
             .where(F.col("spellings") >= 2).select("canonical"))
    return seen.join(split, "canonical").select("canonical", "source", "raw_host", "rows")


def view_host_map(hits: DataFrame, views: DataFrame) -> DataFrame:
    """Hosts each view reports, with registry listings; silent registered views too."""
    counts = hits.groupBy("viewId", "hostname").agg(F.count(F.lit(1)).alias("hits"))
    listed = views.groupBy("viewId").agg(F.count(F.lit(1)).alias("listed"))
    silent = (listed.join(counts.select("viewId").distinct(), "viewId", "left_anti")
              .select("viewId", F.lit(None).cast("string").alias("hostname"),
                      F.lit(0).cast("long").alias("hits")))
    return (counts.unionByName(silent).join(listed, "viewId", "left")
            .select("viewId", "hostname", "hits",
                    F.coalesce("listed", F.lit(0)).cast("long").alias("listed")))


def hits_late_arrivals(hits: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per hit date: hits, hits received over an hour late, and the largest delay."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("hit_ts")) / F.lit(1_000_000))
    return (hits.select(compact_date("date").alias("date"), delay.alias("delay"))
            .groupBy("date").agg(F.count(F.lit(1)).alias("hits"),
                                 F.count_if(F.col("delay") > late_seconds).alias("late_hits"),
                                 F.max("delay").cast("long").alias("max_delay_seconds")))


def distinct_hit_deals_approx(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct converting deals per site and day (HyperLogLog++)."""
    rows = hits.where((F.col("eventCategory") == CONVERSION_CATEGORY) & F.col("hostname").isNotNull())
    return (rows.groupBy("hostname", compact_date("date").alias("date"))
            .agg(F.approx_count_distinct("eventAction", rsd).alias("deals")))


def heavy_ad_keys(hits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ad groups carrying at least ``min_share`` of paid-search hits.

    One pass: hits are counted per ad group with map-side partial counts;
    the total is the sum of those counts, so the shares are exact.
    """
    paid = hits.where((F.col("sourceMedium") == PAID_MEDIUM)
                      & ~F.col("adwordsCustomerID").eqNullSafe(NOT_SET)
                      & ~F.col("adwordsCampaignID").eqNullSafe(NOT_SET)
                      & ~F.col("adwordsAdGroupID").eqNullSafe(NOT_SET))
    per_group = paid.groupBy(*GA_TRIPLE).agg(F.count(F.lit(1)).alias("n"))
    total = per_group.agg(F.sum("n").alias("total"))
    return (per_group.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k")
            .select(*GA_TRIPLE, (F.col("n") / F.col("total")).alias("share"))
            .where(F.col("share") >= min_share))


def view_freshness(hits: DataFrame, views: DataFrame, min_silent: int = 2) -> DataFrame:
    """Per registered view: last day with hits, last usable day, and days since.

    A view day is usable when it has hits and none with an unusable event
    count. ``days_silent`` counts from the last usable day to the last hit
    day of any view; a view is ``stale`` when that reaches ``min_silent``
    or it never had a usable day, so a silently stopped view shows before
    its report goes empty.
    """
    days = (hits.select("viewId", compact_date("date").alias("date"), is_digits("totalEvents").alias("ok"))
            .where(F.col("date").isNotNull())
            .groupBy("viewId", "date").agg(F.bool_and("ok").alias("usable")))
    per_view = days.groupBy("viewId").agg(
        F.max("date").alias("last_hit_date"),
        F.max(F.when(F.col("usable"), F.col("date"))).alias("last_usable_date"))
    latest = days.agg(F.max("date").alias("latest"))
    listed = views.select("viewId").distinct()
    silent = F.datediff(F.col("latest"), F.col("last_usable_date")).cast("int")
    return (with_span(listed.join(per_view, "viewId", "left"), latest)
            .select("viewId", "last_hit_date", "last_usable_date", silent.alias("days_silent"),
                    F.coalesce(silent >= min_silent, F.lit(True)).alias("stale")))


def ad_host_drift(ga: DataFrame) -> DataFrame:
    """Days on which an ad group's leading report host changed from its previous day.

    Per ad group and report day the leading host is the one with the most
    rows (ties to the alphabetically smallest). The window runs per ad group
    over one row per day, never over raw rows.
    """
    rows = ga.select(*GA_TRIPLE, "hostname", report_date("date").alias("date")).where(
        F.col("hostname").isNotNull() & F.col("date").isNotNull()
        & F.col(GA_TRIPLE[0]).isNotNull() & F.col(GA_TRIPLE[1]).isNotNull() & F.col(GA_TRIPLE[2]).isNotNull())
    counts = rows.groupBy(*GA_TRIPLE, "date", "hostname").agg(F.count(F.lit(1)).alias("n"))
    leading = counts.groupBy(*GA_TRIPLE, "date").agg(
        F.min_by("hostname", F.struct(-F.col("n"), F.col("hostname"))).alias("hostname"))
    w = W.partitionBy(*GA_TRIPLE).orderBy("date")
    return (leading.withColumn("previous_host", F.lag("hostname").over(w))
            .where(F.col("previous_host").isNotNull() & (F.col("previous_host") != F.col("hostname")))
            .select(*GA_TRIPLE, "date", "previous_host", "hostname"))


def site_clusters(spark: SparkSession, ga: DataFrame) -> DataFrame:
    """Sites linked through shared ad groups, one row per analytics host.

    ``cluster`` is the alphabetically smallest host of the connected part of
    the host / ad-group graph; ``hosts`` and ``ad_groups`` count its nodes.
    """
    hosts = ga.where(F.col("hostname").isNotNull()).select("hostname").distinct()
    valid = F.lit(True)
    for c in GA_TRIPLE:
        valid = valid & F.col(c).isNotNull() & (F.col(c) != NOT_SET)
    edges = (ga.where(F.col("hostname").isNotNull() & valid)
             .select("hostname", F.to_json(F.array(*GA_TRIPLE)).alias("ad_group")).distinct())
    labels = joined_by_keys(hosts.select(F.col("hostname").alias("node")), edges.toDF("node", "key")).toDF("hostname", "cluster")
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("hosts"))
    groups = (edges.join(labels, "hostname").select("cluster", "ad_group").distinct()
              .groupBy("cluster").agg(F.count(F.lit(1)).alias("ad_groups")))
    return (labels.join(sizes, "cluster").join(groups, "cluster", "left")
            .select("hostname", "cluster", "hosts",
                    F.coalesce("ad_groups", F.lit(0)).cast("long").alias("ad_groups")))


_ATTRIBUTED_SQL = """
host_counts AS (
  SELECT adwordsCustomerID AS c, adwordsCampaignID AS p, adwordsAdGroupID AS g, hostname, count(*) AS n
  FROM google_analytics WHERE hostname IS NOT NULL AND adwordsCustomerID IS NOT NULL
    AND adwordsCampaignID IS NOT NULL AND adwordsAdGroupID IS NOT NULL
  GROUP BY ALL
), best AS (
  SELECT c, p, g, arg_min(hostname, (-n, hostname)) AS hostname FROM host_counts GROUP BY c, p, g
), attributed AS (
  SELECT a.*, b.hostname FROM google_ads a
  LEFT JOIN best b ON a.external_customer_id = b.c AND a.campaign_id = b.p AND a.ad_group_id = b.g
)"""

ADS_HOST_ATTRIBUTION_SQL = "WITH " + _ATTRIBUTED_SQL + " SELECT * FROM attributed"

ADS_JOIN_FANOUT_SQL = """
WITH a AS (SELECT external_customer_id || campaign_id || ad_group_id AS ad_key, count(*) AS ads_rows,
                  sum(coalesce(conversions, 0)) AS conversions FROM google_ads GROUP BY 1),
g AS (SELECT adwordsCustomerID || adwordsCampaignID || adwordsAdGroupID AS k, count(*) AS n,
             count(DISTINCT hostname) AS hosts FROM google_analytics GROUP BY 1)
SELECT a.ad_key, a.ads_rows, a.conversions, coalesce(g.n, 0) AS analytics_rows, coalesce(g.hosts, 0) AS hosts,
       CASE WHEN coalesce(g.n, 0) = 0 THEN a.conversions ELSE a.conversions * g.n END AS inflated_conversions
FROM a LEFT JOIN g ON a.ad_key IS NOT DISTINCT FROM g.k
"""

AD_KEY_COLLISIONS_SQL = """
WITH t AS (
  SELECT external_customer_id AS c, campaign_id AS p, ad_group_id AS g, 1 AS a, 0 AS b FROM google_ads
  UNION ALL
  SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, 0, 1 FROM google_analytics
)
SELECT c || p || g AS ad_key, count(DISTINCT (c, p, g)) AS triples, sum(a) AS ads_rows, sum(b) AS analytics_rows
FROM t WHERE c IS NOT NULL AND p IS NOT NULL AND g IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (c, p, g)) >= 2
"""

UNATTRIBUTED_ADS_SQL = "WITH " + _ATTRIBUTED_SQL + """
SELECT date, sum(coalesce(conversions, 0)) AS total_conversions,
       count(*) FILTER (WHERE hostname IS NULL) AS unattributed_rows,
       coalesce(sum(coalesce(conversions, 0)) FILTER (WHERE hostname IS NULL), 0) AS unattributed_conversions
FROM attributed GROUP BY date
"""

TOP_AD_GROUPS_SQL = """
WITH s AS (SELECT date, external_customer_id, campaign_id, ad_group_id, sum(coalesce(conversions, 0)) AS conversions
           FROM google_ads GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY conversions DESC,
        external_customer_id ASC NULLS FIRST, campaign_id ASC NULLS FIRST, ad_group_id ASC NULLS FIRST) AS rank FROM s)
SELECT date, CAST(rank AS INTEGER) AS rank, external_customer_id, campaign_id, ad_group_id, conversions
FROM r WHERE rank <= 10
"""

ADS_REPEATED_ROWS_SQL = """
WITH r AS (SELECT date, external_customer_id, campaign_id, ad_group_id, conversions, count(*) AS n
           FROM google_ads GROUP BY ALL),
g AS (SELECT date, external_customer_id, campaign_id, ad_group_id, sum(n) AS rows, count(*) AS v
      FROM r GROUP BY ALL)
SELECT date, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(v) AS BIGINT) AS distinct_rows,
       count(*) FILTER (WHERE v >= 2) AS conflicting_groups
FROM g GROUP BY date
"""

CAMPAIGN_SITE_CONVERSIONS_SQL = "WITH " + _ATTRIBUTED_SQL + """
SELECT external_customer_id, campaign_id, hostname, date, count(*) AS ads_rows,
       sum(coalesce(conversions, 0)) AS conversions
FROM attributed GROUP BY ALL
"""

FRACTIONAL_ADS_ATTRIBUTION_SQL = """
WITH w AS (
  SELECT adwordsCustomerID AS c, adwordsCampaignID AS p, adwordsAdGroupID AS g, hostname,
         sum(CAST(totalEvents AS BIGINT)) AS w
  FROM google_analytics WHERE hostname IS NOT NULL AND adwordsCustomerID IS NOT NULL
    AND adwordsCampaignID IS NOT NULL AND adwordsAdGroupID IS NOT NULL
  GROUP BY ALL
), t AS (SELECT c, p, g, sum(w) AS total FROM w GROUP BY ALL),
shares AS (
  SELECT CASE WHEN t.total > 0 THEN w.hostname END AS hostname, a.date,
         CASE WHEN t.total > 0 THEN coalesce(a.conversions, 0) * w.w / t.total
              ELSE coalesce(a.conversions, 0) END AS conv
  FROM google_ads a
  LEFT JOIN t ON a.external_customer_id = t.c AND a.campaign_id = t.p AND a.ad_group_id = t.g AND t.total > 0
  LEFT JOIN w ON w.c = t.c AND w.p = t.p AND w.g = t.g
)
SELECT hostname, date, sum(conv) AS conversions FROM shares GROUP BY ALL
"""

ANALYTICS_REPEATED_ROWS_SQL = """
WITH r AS (SELECT date AS raw, hostname, eventAction, eventLabel, adwordsCustomerID, adwordsCampaignID,
                  adwordsAdGroupID, adwordsCreativeID, totalEvents, count(*) AS n
           FROM google_analytics GROUP BY ALL),
d AS (SELECT *, """ + sql.report_date("raw") + """ AS date FROM r)
SELECT date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated, max(n) AS max_copies
FROM d WHERE date IS NOT NULL GROUP BY date
"""

DEAL_TYPE_MIX_SQL = """
WITH r AS (SELECT hostname, """ + sql.REPORT_DATE + """ AS d, eventLabel, eventAction, """ + sql.DIGITS + """ AS ev
           FROM google_analytics)
SELECT hostname, d AS date, eventLabel, count(*) AS rows, CAST(sum(ev) AS BIGINT) AS events,
       count(DISTINCT eventAction) AS deals
FROM r WHERE hostname IS NOT NULL AND d IS NOT NULL AND ev IS NOT NULL GROUP BY ALL
"""

HOST_VARIANTS_SQL = """
WITH s AS (
  SELECT 'crm' AS source, hostname AS raw_host, count(*) AS rows FROM """ + sql.HOSTED_CRM + """
  WHERE hostname IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'google_analytics', hostname, count(*) FROM google_analytics WHERE hostname IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'hits', hostname, count(*) FROM hits WHERE hostname IS NOT NULL GROUP BY ALL
), c AS (SELECT *, regexp_replace(lower(raw_host), '^www\\.', '') AS canonical FROM s)
SELECT canonical, source, raw_host, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(DISTINCT raw_host) >= 2)
"""

VIEW_HOST_MAP_SQL = """
WITH c AS (SELECT viewId, hostname, count(*) AS hits FROM hits GROUP BY ALL),
l AS (SELECT viewId, count(*) AS listed FROM report_views GROUP BY viewId)
SELECT c.viewId, c.hostname, c.hits, coalesce(l.listed, 0) AS listed FROM c LEFT JOIN l ON l.viewId = c.viewId
UNION ALL
SELECT l.viewId, NULL, 0, l.listed FROM l WHERE l.viewId NOT IN (SELECT viewId FROM c)
"""

HITS_LATE_ARRIVALS_SQL = """
SELECT try_strptime(date, '%Y%m%d')::DATE AS date, count(*) AS hits,
       count(*) FILTER (WHERE floor((epoch_us(received_at) - epoch_us(hit_ts)) / 1000000) > 3600) AS late_hits,
       CAST(max(floor((epoch_us(received_at) - epoch_us(hit_ts)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM hits GROUP BY 1
"""

HEAVY_AD_KEYS_APPROX_SQL = """
WITH p AS (SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, count(*) AS n FROM hits
           WHERE sourceMedium = 'google / cpc' AND adwordsCustomerID <> '(not set)'
             AND adwordsCampaignID <> '(not set)' AND adwordsAdGroupID <> '(not set)' GROUP BY ALL)
SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, n / (SELECT sum(n) FROM p) AS share
FROM p WHERE n / (SELECT sum(n) FROM p) >= 0.01
"""

SITE_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT hostname, to_json([adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID]) AS grp
  FROM google_analytics
  WHERE hostname IS NOT NULL AND adwordsCustomerID IS NOT NULL AND adwordsCampaignID IS NOT NULL
    AND adwordsAdGroupID IS NOT NULL AND adwordsCustomerID <> '(not set)'
    AND adwordsCampaignID <> '(not set)' AND adwordsAdGroupID <> '(not set)'
), hh AS (
  SELECT DISTINCT a.hostname AS h1, b.hostname AS h2 FROM e a JOIN e b ON a.grp = b.grp
), reach(h, r) AS (
  SELECT DISTINCT hostname, hostname FROM google_analytics WHERE hostname IS NOT NULL
  UNION
  SELECT reach.h, hh.h2 FROM reach JOIN hh ON hh.h1 = reach.r
), lab AS (SELECT h AS hostname, min(r) AS cluster FROM reach GROUP BY h)
SELECT l.hostname, l.cluster,
       (SELECT count(*) FROM lab x WHERE x.cluster = l.cluster) AS hosts,
       (SELECT count(DISTINCT e.grp) FROM e JOIN lab y ON y.hostname = e.hostname WHERE y.cluster = l.cluster) AS ad_groups
FROM lab l
"""

VIEW_FRESHNESS_SQL = """
WITH d AS (SELECT viewId, try_strptime(date, '%Y%m%d')::DATE AS date,
                  bool_and(coalesce(regexp_full_match(totalEvents, '[0-9]+'), false)) AS usable
           FROM hits WHERE try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY ALL),
v AS (SELECT viewId, max(date) AS last_hit_date, max(date) FILTER (WHERE usable) AS last_usable_date
      FROM d GROUP BY viewId),
l AS (SELECT DISTINCT viewId FROM report_views)
SELECT l.viewId, v.last_hit_date, v.last_usable_date,
       CAST((SELECT max(date) FROM d) - v.last_usable_date AS INTEGER) AS days_silent,
       coalesce((SELECT max(date) FROM d) - v.last_usable_date >= 2, true) AS stale
FROM l LEFT JOIN v ON v.viewId = l.viewId
"""

AD_HOST_DRIFT_SQL = """
WITH r AS (SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, hostname, """ + sql.REPORT_DATE + """ AS date
           FROM google_analytics),
c AS (SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, date, hostname, count(*) AS n FROM r
      WHERE hostname IS NOT NULL AND date IS NOT NULL AND adwordsCustomerID IS NOT NULL
        AND adwordsCampaignID IS NOT NULL AND adwordsAdGroupID IS NOT NULL GROUP BY ALL),
lead AS (SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, date, arg_min(hostname, (-n, hostname)) AS hostname
         FROM c GROUP BY ALL),
w AS (SELECT *, lag(hostname) OVER (PARTITION BY adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID ORDER BY date)
                AS previous_host FROM lead)
SELECT adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID, date, previous_host, hostname
FROM w WHERE previous_host IS NOT NULL AND previous_host <> hostname
"""
