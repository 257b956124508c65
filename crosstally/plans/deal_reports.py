"""Reports over single deals: where each was seen, which are missing, whose they are, and what late ones will add."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import (
    CONVERSION_CATEGORY, as_date, compact_date, date_lit, url_host, usable_click, utc_date,
)
from crosstally.functions.sql import AS_OF, HOST, PAID_CRM
from crosstally.operators.crm import SITE_DAY, paid_deals, with_host
from crosstally.operators.graph import joined_by_keys
from crosstally.operators.ranking import global_rank
from crosstally.operators.series import with_span
from crosstally.plans.crm_reports import CRM_DAILY_VOLUME_SQL, daily_volume
from crosstally.plans.deals import CRM_DEAL_UPSERT_SQL, latest_per_deal
from crosstally.session import materialize, run_folder

HIT_COLUMNS = ["hit_ts", "viewId", "hostname", "sourceMedium", "adwordsCustomerID", "adwordsCampaignID", "adwordsAdGroupID"]
# What a volume drop is broken down by.
DIMENSIONS = ["hostname", "utm_source", "source", "property_id", "current_stage"]
# Days after which no more records of a date are expected.
SETTLED = 30


def conversions(hits: DataFrame) -> DataFrame:
    """Hits that report a deal, with its number as ``deal_id``."""
    return hits.where(F.col("eventCategory") == CONVERSION_CATEGORY).withColumnRenamed("eventAction", "deal_id")


def recovery_list(hits: DataFrame, crm: DataFrame) -> DataFrame:
    """Deals that analytics recorded and no CRM record has, and whether their day had a volume alert."""
    found = conversions(hits).groupBy("deal_id").agg(
        F.min(compact_date("date")).alias("date"), F.min("hostname").alias("hostname"), F.min("eventLabel").alias("deal_type"))
    alerts = daily_volume(crm).select("date", F.col("alert").alias("outage"))
    return (found.join(crm.select("deal_id").distinct(), "deal_id", "left_anti").join(alerts, "date", "left")
            .select("deal_id", "date", "hostname", "deal_type", F.coalesce("outage", F.lit(False)).alias("outage")))


def deal_journey(crm: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per deal number in the CRM or the hits: its current record and its first conversion."""
    reported = crm.groupBy("deal_id").agg(F.coalesce(F.bool_or("conversion_sent"), F.lit(False)).alias("reported"))
    deals = latest_per_deal(crm).join(reported, "deal_id").select(
        "deal_id", F.col("date").alias("crm_date"), "utm_source", F.col("current_stage").alias("stage"), url_host("url").alias("crm_host"), "reported")
    first = conversions(hits).groupBy("deal_id").agg(F.min(F.struct(*HIT_COLUMNS)).alias("hit"))
    where = F.when(F.col("hit").isNull(), "crm").when(F.col("reported").isNull(), "analytics").otherwise("both")
    return deals.join(first, "deal_id", "full").select(
        "deal_id", where.alias("found_in"), *deals.columns[1:],
        *(F.col(f"hit.{c}").alias("hit_host" if c == "hostname" else c) for c in HIT_COLUMNS if c != "viewId"))


def repeat_customers(crm: DataFrame) -> DataFrame:
    """Group deals that share a visitor or a click, directly or through others, and number each customer's deals."""
    spark = crm.sparkSession
    known = crm.where(F.col("deal_id").isNotNull())
    deals = materialize(known.groupBy("deal_id").agg(F.min("date").alias("date")), run_folder(spark, "customers") + "/deals")
    visitor = F.when(F.col("google_client_id") != "", F.concat(F.lit("v"), "google_client_id"))
    click = F.when(usable_click("click_id"), F.concat(F.lit("c"), "click_id"))
    keys = known.select(F.col("deal_id").alias("node"), F.explode(F.array(visitor, click)).alias("key"))
    customers = joined_by_keys(deals.select(F.col("deal_id").alias("node")), keys).toDF("deal_id", "customer_id")
    sizes = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_deals"))
    ranked = global_rank(spark, deals.join(customers, "deal_id"), "customer_id", [F.col("date"), F.col("deal_id")], "deal_no")
    return ranked.join(sizes, "customer_id").select("deal_id", "date", "customer_id", "customer_deals", "deal_no")


def late_deal_projection(crm: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per site-day, the deals that have arrived and how many there will be once late records are in.

    Older days show by how much counts grow from each age to the next; a young day grows by all that it has still ahead.
    """
    age, delay = F.datediff(date_lit(as_date(as_of)), F.col("date")), F.datediff(utc_date("exported_at"), F.col("date"))
    arrived = (paid_deals(crm).where(F.col("deal_id").isNotNull()).select(*SITE_DAY, age.alias("age"), delay.alias("delay"))
               .where("age >= 1 and delay <= age").groupBy(*SITE_DAY, "age", "delay").agg(F.count(F.lit(1)).alias("n")))
    arrived = materialize(arrived, run_folder(crm.sparkSession, "late-deals") + "/arrived")
    older = (arrived.groupBy(F.least("age", F.lit(SETTLED)).alias("age"), "delay").agg(F.sum("n").alias("n"))
             .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(SETTLED - 1)))).where("age > k"))
    counted = older.groupBy("k").agg(*(F.sum(F.when(F.col("delay") <= F.col("k") + more, F.col("n"))).alias(name) for more, name in ((0, "now"), (1, "then"))))
    growth = counted.agg(F.map_from_entries(F.collect_list(F.struct("k", F.coalesce(F.col("then") / F.col("now"), F.lit(1.0)).alias("g")))).alias("growth"))
    days = with_span(arrived.groupBy(*SITE_DAY, "age").agg(F.sum("n").alias("crm_deals")), growth)
    ahead = F.when(F.col("age") < SETTLED, F.sequence("age", F.lit(SETTLED - 1))).otherwise(F.array().cast("array<int>"))
    expected = F.aggregate(ahead, F.col("crm_deals").cast("double"), lambda n, k: n * F.coalesce(F.try_element_at("growth", k), F.lit(1.0)))
    return days.select(*SITE_DAY, "crm_deals", expected.alias("expected_deals"))


def volume_drop_drivers(crm: DataFrame, min_pct: float = 70.0) -> DataFrame:
    """For each day with a volume alert, the records that each site, channel, source, property and stage lost."""
    drops = materialize(daily_volume(crm, min_pct).where("alert").select("date", (F.col("previous_rows") - F.col("rows")).alias("loss")),
                        run_folder(crm.sparkSession, "volume-drops") + "/drops")
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS))).alias("v")
    needed = drops.select("date").union(drops.select(F.date_sub("date", 1))).distinct()
    counts = (with_host(crm).join(needed, "date", "left_semi").select("date", values)
              .groupBy("date", "v").agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(0).cast("long")
    both = counts.select("date", "v", F.col("n").alias("rows"), none.alias("previous_rows")).union(
        counts.select(F.date_add("date", 1), "v", none, "n"))
    lost = F.col("previous_rows") - F.col("rows")
    return (both.join(drops, "date").groupBy("date", "v", "loss").agg(F.sum("rows").alias("rows"), F.sum("previous_rows").alias("previous_rows"))
            .select("date", "v.dimension", "v.value", "rows", "previous_rows", lost.alias("lost_rows"), (lost / F.col("loss")).alias("share")))


# Each report as a DuckDB query.
CRM_RECOVERY_LIST_SQL = f"""
SELECT f.*, coalesce(v.alert, false) AS outage
FROM (SELECT eventAction AS deal_id, min(CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime(date, '%Y%m%d')::DATE END) AS date,
             min(hostname), min(eventLabel)
      FROM hits WHERE eventCategory = 'Bitrix_conversions' GROUP BY eventAction) f
LEFT JOIN ({CRM_DAILY_VOLUME_SQL}) v ON v.date = f.date
WHERE NOT EXISTS (SELECT 1 FROM crm WHERE crm.deal_id = f.deal_id)
"""

DEAL_JOURNEY_SQL = f"""
WITH c AS (SELECT u.*, r.reported, {HOST} AS h FROM ({CRM_DEAL_UPSERT_SQL}) u
           JOIN (SELECT deal_id, coalesce(bool_or(conversion_sent), false) AS reported FROM crm GROUP BY deal_id) r ON r.deal_id = u.deal_id),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eventAction ORDER BY hit_ts, viewId NULLS FIRST, hostname NULLS FIRST, sourceMedium NULLS FIRST,
                     adwordsCustomerID NULLS FIRST, adwordsCampaignID NULLS FIRST, adwordsAdGroupID NULLS FIRST) AS k
      FROM hits WHERE eventCategory = 'Bitrix_conversions') WHERE k = 1)
SELECT coalesce(c.deal_id, a.eventAction), CASE WHEN a.k IS NULL THEN 'crm' WHEN c.deal_id IS NULL THEN 'analytics' ELSE 'both' END,
       c.date, c.utm_source, c.current_stage, c.h, c.reported, a.hit_ts, a.hostname, a.sourceMedium, a.adwordsCustomerID, a.adwordsCampaignID, a.adwordsAdGroupID
FROM c FULL JOIN a ON a.eventAction = c.deal_id
"""

REPEAT_CUSTOMERS_SQL = """
WITH RECURSIVE d AS (SELECT deal_id, min(date) AS date FROM crm WHERE deal_id IS NOT NULL GROUP BY deal_id),
k AS (SELECT DISTINCT deal_id, 'v' || google_client_id AS key FROM crm WHERE deal_id IS NOT NULL AND google_client_id <> ''
      UNION SELECT DISTINCT deal_id, 'c' || click_id FROM crm WHERE deal_id IS NOT NULL AND click_id NOT IN ('', '0')),
l AS (SELECT DISTINCT a.deal_id AS x, b.deal_id AS y FROM k a JOIN k b ON a.key = b.key),
r AS (SELECT deal_id AS x, deal_id AS y FROM d UNION SELECT r.x, l.y FROM r JOIN l ON l.x = r.y),
g AS (SELECT x AS deal_id, min(y) AS customer_id FROM r GROUP BY x)
SELECT deal_id, date, customer_id, count(*) OVER (PARTITION BY customer_id),
       row_number() OVER (PARTITION BY customer_id ORDER BY date, deal_id)
FROM d JOIN g USING (deal_id)
"""

LATE_DEAL_PROJECTION_SQL = f"""
WITH r AS (SELECT hostname, date, {AS_OF} - date AS age, CAST(timezone('UTC', exported_at) AS DATE) - date AS delay FROM {PAID_CRM} WHERE deal_id IS NOT NULL),
a AS (SELECT * FROM r WHERE age >= 1 AND delay <= age),
g AS (SELECT k, coalesce(count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0), 1) AS g
      FROM a, (SELECT unnest(generate_series(1, 29)) AS k) WHERE age > k GROUP BY k),
d AS (SELECT hostname, date, age, count(*) AS n FROM a GROUP BY ALL)
SELECT hostname, date, n, n * coalesce((SELECT product(g) FROM g WHERE k >= age), 1) FROM d
"""

VOLUME_DROP_DRIVERS_SQL = f"""
WITH v AS (SELECT * FROM ({CRM_DAILY_VOLUME_SQL}) WHERE alert), h AS (SELECT *, {HOST} AS hostname FROM crm),
u AS ({" UNION ALL ".join(f"SELECT date, '{d}' AS dimension, {d} AS value FROM h" for d in DIMENSIONS)})
SELECT v.date, dimension, value, count_if(u.date = v.date) AS rows, count_if(u.date < v.date) AS previous_rows,
       count_if(u.date < v.date) - count_if(u.date = v.date) AS lost_rows,
       (count_if(u.date < v.date) - count_if(u.date = v.date)) / any_value(v.previous_rows - v.rows) AS share
FROM v JOIN u ON u.date IN (v.date, v.date - 1) GROUP BY v.date, dimension, value
"""
