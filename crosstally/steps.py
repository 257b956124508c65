"""The building blocks of the daily jobs, each run on its own over whole tables.

Every function takes a session and the folder holding the input tables and
returns one intermediate of the reconciliation, ingest or alerts: a scan, a
filter, a join, an aggregate or a derived column. They let a data team look
at (and test) any step of a job in isolation, on the same data the job reads.
Where the run date matters it is the day after the last CRM date, as in
``crosstally.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions import sql
from crosstally.functions.expressions import (
    NOT_SET, ad_key, compact_date, date_lit, format_percent, gap_percent, parse_percent, report_date,
    strict_long, utc_date,
)
from crosstally.operators import ads as ads_ops
from crosstally.operators import analytics as ga_ops
from crosstally.operators import crm as crm_ops
from crosstally.operators.analytics import ADS_TRIPLE, key_host_rows
from crosstally.plans import alerts, crm_reports, ingest, validate
from crosstally.plans import reconcile as rec
from crosstally.session import run_folder, workspace
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import CRM, STATISTICS
from crosstally.sources.tables import Inputs


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    workspace(spark)
    return Inputs(spark, data_dir)


def _yesterday(crm: DataFrame) -> dt.date:
    return rec.default_as_of(crm) - dt.timedelta(days=1)


def _legacy_parts(t: Inputs):
    crm = t.crm
    as_of = rec.default_as_of(crm)
    crm_sd = crm_ops.site_day_deals(crm_ops.paid_deals(crm))
    ga_sd = ga_ops.site_day_events(ga_ops.typed_report(t.google_analytics))
    ads_day = t.google_ads.where(F.col("date") == date_lit(as_of - dt.timedelta(days=1)))
    ads_sd = ads_ops.site_day_ads_glued(ads_day, t.google_analytics)
    return crm_sd, ga_sd, ads_sd


# Scans, sources and sinks

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM export read with its declared schema."""
    return _inputs(spark, data_dir).crm


def view_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered views, duplicates kept."""
    return _inputs(spark, data_dir).report_views.select("viewId")


def sink_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statistics into a table that does not exist yet, creating it."""
    t = _inputs(spark, data_dir)
    path = run_folder(spark, "load") + "/statistics"
    stats = rec.reconcile(t.crm, t.google_analytics, t.google_ads, rec.default_as_of(t.crm))
    sink.append_rows(spark, stats, path)
    return sink.read_table(spark, path, STATISTICS)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last hit day's report to the stored report after a schema check.

    The stored report is first created from the typed rows of the existing
    export; the append then adds the day's rows, repeats and all.
    """
    t = _inputs(spark, data_dir)
    folder = run_folder(spark, "append")
    path = folder + "/google_analytics"
    validate.load_report(spark, t.google_analytics, path, folder + "/google_analytics_quarantine")
    as_of = ingest.latest_hit_day(t.hits) + dt.timedelta(days=1)
    ingest.append_report(spark, ingest.daily_report(t.hits, t.report_views, as_of), path)
    return ingest.read_report(spark, path)


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace statistics twice; one copy remains."""
    t = _inputs(spark, data_dir)
    path = run_folder(spark, "replace") + "/statistics"
    stats = rec.reconcile(t.crm, t.google_analytics, t.google_ads, rec.default_as_of(t.crm))
    sink.replace_table(stats, path)
    sink.replace_table(stats, path)
    return sink.read_table(spark, path, STATISTICS)


# Projections and filters

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paid CRM columns the reconciliation selects, with each record's host."""
    crm = _inputs(spark, data_dir).crm.where(F.col("utm_source") == "adwords")
    return crm_ops.with_host(crm).select(*CRM.fieldNames()[:-1], "hostname")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site-day event sums under the statistics name ``ga_deals``."""
    ga = _inputs(spark, data_dir).google_analytics
    return ga_ops.site_day_events(ga_ops.typed_report(ga)).where(
        F.col("hostname").isNotNull() & F.col("date").isNotNull())


def tag_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CRM row counts tagged with the metric name the volume check uses."""
    crm = _inputs(spark, data_dir).crm
    return crm.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("count_rows").alias("metric"), "date", "rows")


def filter_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM records whose channel is exactly 'adwords'."""
    return _inputs(spark, data_dir).crm.where(F.col("utm_source") == "adwords")


def filter_relative_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM records dated one day before the run date."""
    crm = _inputs(spark, data_dir).crm
    return crm.where(F.col("date") == date_lit(_yesterday(crm)))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the last seven hit days, bounds included."""
    hits = _inputs(spark, data_dir).hits
    last = ingest.latest_hit_day(hits)
    return ingest.hits_in_days(hits, last - dt.timedelta(days=6), last)


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of paid-search conversions: exact, case-sensitive category and medium."""
    hits = _inputs(spark, data_dir).hits
    return hits.where(ingest.filter_condition(ingest.PAID_FILTERS))


def filter_missing_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid CRM records without a click id ('' and '0' count as ids)."""
    return crm_ops.paid_deals(_inputs(spark, data_dir).crm).where(F.col("click_id").isNull())


def filter_out_of_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows whose ads gap lies outside +-10%."""
    t = _inputs(spark, data_dir)
    stats = rec.reconcile(t.crm, t.google_analytics, t.google_ads, rec.default_as_of(t.crm))
    return alerts.breaches(stats)


def filter_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose CRM volume fell below 70% of the day before."""
    return crm_reports.daily_volume(_inputs(spark, data_dir).crm).where("alert")


# Null handling and joins

def join_ads_hostname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's ad rows with each host their glued key matches and the match count.

    One row per (ad row, host) with ``matches`` report rows, instead of one row
    per match; NULL keys match each other; unmatched ad rows keep a NULL host.
    """
    t = _inputs(spark, data_dir)
    ads = t.google_ads.where(F.col("date") == date_lit(_yesterday(t.crm)))
    keyed = ads.withColumn("ad_key", ad_key(*ADS_TRIPLE))
    hosts = key_host_rows(t.google_analytics).withColumnRenamed("ad_key", "k")
    return (keyed.join(hosts, keyed["ad_key"].eqNullSafe(hosts["k"]), "left")
            .select(*ads.columns, "ad_key", "hostname", F.col("n").alias("matches")))


def fill_not_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-to-host join with '(not set)' for every missing text: ids, the glued key, and hosts that no report row gives."""
    return join_ads_hostname(spark, data_dir).fillna(NOT_SET)


def join_three_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM site-days with the report and ad totals attached (NULL where absent)."""
    crm_sd, ga_sd, ads_sd = _legacy_parts(_inputs(spark, data_dir))
    return (crm_sd.select("hostname", "date", "crm_deals")
            .join(ga_sd, ["hostname", "date"], "left").join(ads_sd, ["hostname", "date"], "left"))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-source join with absent report and ad totals counted as 0."""
    return join_three_sources(spark, data_dir).fillna(0, subset=["ga_deals"]).fillna(0.0, subset=["ads_deals"])


def join_missing_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM site-days with the count of records lacking a click id (NULL when none)."""
    crm_sd, _, _ = _legacy_parts(_inputs(spark, data_dir))
    return crm_sd.select("hostname", "date", "crm_deals", "deals_without_gclid")


def join_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two daily CRM counts of the volume check side by side."""
    crm = _inputs(spark, data_dir).crm
    return alerts.volume_check(crm, rec.default_as_of(crm)).select("metric", "yesterday", "today")


# Aggregates and ordering

def agg_crm_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL deal ids (not distinct) per paid site-day."""
    crm_sd, _, _ = _legacy_parts(_inputs(spark, data_dir))
    return crm_sd.select("hostname", "date", "crm_deals")


def agg_ga_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed report events per site-day."""
    return rename_columns(spark, data_dir)


def agg_ads_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's ad conversions per site through the glued-key join."""
    _, _, ads_sd = _legacy_parts(_inputs(spark, data_dir))
    return ads_sd


def agg_missing_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid records with no click id per site-day, NULL deal ids included."""
    paid = crm_ops.paid_deals(_inputs(spark, data_dir).crm).where(F.col("click_id").isNull())
    return paid.groupBy("hostname", "date").agg(F.count(F.lit(1)).alias("deals_without_gclid"))


def agg_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM rows per day, every channel, repeats and NULL ids included."""
    return _inputs(spark, data_dir).crm.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid site-day deal counts, largest first (ties by site and date)."""
    return agg_crm_deals(spark, data_dir).orderBy(F.desc("crm_deals"), "hostname", "date")


def union_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-view conversion reports of every day stacked, view ids dropped."""
    t = _inputs(spark, data_dir)
    return ingest.backfill_report(t.hits, t.report_views)


# Derived columns

def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad row with its glued key (NULL when an id is NULL)."""
    ads = _inputs(spark, data_dir).google_ads
    return ads.withColumn("ad_key", ad_key(*ADS_TRIPLE))


def cast_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with the event count as an integer; other text stops the query."""
    ga = _inputs(spark, data_dir).google_analytics
    return ga.withColumn("totalEvents", strict_long("totalEvents", "totalEvents"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with the date parsed from either stored format."""
    ga = _inputs(spark, data_dir).google_analytics
    return ga.withColumn("date", report_date("date"))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit day text with the ISO date text the stored report uses."""
    hits = _inputs(spark, data_dir).hits
    return (hits.select("date").distinct()
            .select(F.col("date").alias("day_text"),
                    F.date_format(compact_date("date"), "yyyy-MM-dd").alias("iso_date")))


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CRM record's export time with its UTC calendar date."""
    crm = _inputs(spark, data_dir).crm
    return crm.select("deal_id", "exported_at", utc_date("exported_at").alias("export_date"))


def date_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run date and the two days before it that the alerts compare."""
    crm = _inputs(spark, data_dir).crm
    day = crm.agg((F.max("date") + 1).alias("as_of"))
    return day.select("as_of", F.date_sub("as_of", 1).alias("day_1"), F.date_sub("as_of", 2).alias("day_2"))


def gap_percent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day, the report and ad gaps against the CRM as numbers."""
    df = fill_zero(spark, data_dir)
    return df.select("hostname", "date", gap_percent("ga_deals", "crm_deals").alias("ga_gap"),
                     gap_percent("ads_deals", "crm_deals").alias("ads_gap"))


def ratio_percent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CRM day, its rows as a percentage of the day before."""
    return crm_reports.daily_volume(_inputs(spark, data_dir).crm).select("date", "ratio")


def format_percent_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day, the gaps as percent text with one decimal."""
    return gap_percent_values(spark, data_dir).select(
        "hostname", "date", format_percent("ga_gap").alias("ga_vs_crm"),
        format_percent("ads_gap").alias("ads_vs_crm"))


def parse_percent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day, the number before '%' of the ad gap text."""
    return format_percent_text(spark, data_dir).select(
        "hostname", "date", parse_percent("ads_vs_crm").alias("ads_gap"))


def volume_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume alert message of every day whose CRM volume dropped."""
    drops = crm_reports.daily_volume(_inputs(spark, data_dir).crm).where("alert")
    return drops.select("date", F.format_string(alerts.VOLUME_TEMPLATE, F.col("ratio")).alias("message"))


SCAN_TABLE_SQL = "SELECT * FROM crm"
VIEW_REGISTRY_SQL = "SELECT viewId FROM report_views"
PROJECT_COLUMNS_SQL = ("SELECT deal_id, date, lead_date, source, utm_source, google_client_id, click_id, url, "
                       "previous_stage, current_stage, conversion_sent, property_id, " + sql.HOST +
                       " AS hostname FROM crm WHERE utm_source = 'adwords'")
RENAME_COLUMNS_SQL = ("SELECT hostname, d AS date, CAST(sum(CAST(totalEvents AS BIGINT)) AS BIGINT) AS ga_deals "
                      "FROM (SELECT *, " + sql.REPORT_DATE + " AS d FROM google_analytics) "
                      "WHERE hostname IS NOT NULL AND d IS NOT NULL GROUP BY hostname, d")
TAG_METRIC_SQL = "SELECT 'count_rows' AS metric, date, count(*) AS rows FROM crm GROUP BY date"
FILTER_CHANNEL_SQL = "SELECT * FROM crm WHERE utm_source = 'adwords'"
FILTER_RELATIVE_DAY_SQL = "SELECT * FROM crm WHERE date = (SELECT max(date) FROM crm)"
FILTER_DATE_RANGE_SQL = ("SELECT * FROM hits WHERE regexp_full_match(date, '[0-9]{8}') AND date BETWEEN "
                         "strftime((SELECT max(strptime(date, '%Y%m%d')) FROM hits "
                         "WHERE regexp_full_match(date, '[0-9]{8}')) - INTERVAL 6 DAY, '%Y%m%d') AND "
                         "(SELECT max(date) FROM hits WHERE regexp_full_match(date, '[0-9]{8}'))")
FILTER_DIMENSIONS_SQL = ("SELECT * FROM hits WHERE eventCategory = 'Bitrix_conversions' "
                         "AND sourceMedium = 'google / cpc'")
FILTER_MISSING_CLICK_SQL = "SELECT * FROM " + sql.PAID_CRM + " WHERE click_id IS NULL"
AGG_MISSING_CLICK_SQL = ("SELECT hostname, date, count(*) AS deals_without_gclid FROM " + sql.PAID_CRM +
                         " WHERE click_id IS NULL GROUP BY hostname, date")
AGG_DAY_COUNT_SQL = "SELECT date, count(*) AS rows FROM crm GROUP BY date"
AGG_CRM_DEALS_SQL = "SELECT hostname, date, count(deal_id) AS crm_deals FROM " + sql.PAID_CRM + " GROUP BY ALL"
COMPOSITE_KEY_SQL = "SELECT *, external_customer_id || campaign_id || ad_group_id AS ad_key FROM google_ads"
CAST_METRIC_SQL = ("SELECT * REPLACE (CAST(totalEvents AS BIGINT) AS totalEvents) FROM google_analytics")
PARSE_DATE_SQL = "SELECT * REPLACE (" + sql.REPORT_DATE + " AS date) FROM google_analytics"
FORMAT_DATE_SQL = ("SELECT date AS day_text, strftime(try_strptime(date, '%Y%m%d'), '%Y-%m-%d') AS iso_date "
                   "FROM (SELECT DISTINCT date FROM hits)")
TIMESTAMP_TO_DATE_SQL = ("SELECT deal_id, exported_at, CAST(timezone('UTC', exported_at) AS DATE) AS export_date "
                         "FROM crm")
DATE_OFFSET_SQL = ("SELECT max(date) + 1 AS as_of, max(date) AS day_1, max(date) - 1 AS day_2 FROM crm")
JOIN_ADS_HOSTNAME_SQL = """
WITH a AS (SELECT *, external_customer_id || campaign_id || ad_group_id AS ad_key FROM google_ads
           WHERE date = (SELECT max(date) FROM crm)),
g AS (SELECT adwordsCustomerID || adwordsCampaignID || adwordsAdGroupID AS k, hostname, count(*) AS n
      FROM google_analytics GROUP BY ALL)
SELECT a.date, a.external_customer_id, a.campaign_id, a.ad_group_id, a.conversions, a.ad_key, g.hostname,
       g.n AS matches
FROM a LEFT JOIN g ON a.ad_key IS NOT DISTINCT FROM g.k
"""
FILL_NOT_SET_SQL = ("SELECT * REPLACE (" + ", ".join(
    f"coalesce({c}, '(not set)') AS {c}"
    for c in ("external_customer_id", "campaign_id", "ad_group_id", "ad_key", "hostname")) +
    ") FROM (" + JOIN_ADS_HOSTNAME_SQL + ")")
SORT_BY_MEASURE_SQL = AGG_CRM_DEALS_SQL

SINK_LOAD_SQL = rec.RECONCILE_SQL
SINK_REPLACE_SQL = rec.RECONCILE_SQL
SINK_APPEND_SQL = ("SELECT * FROM (" + validate.ANALYTICS_VALIDATE_SQL + ") UNION ALL SELECT * FROM (" +
                   ingest.DAILY_INGEST_SQL + ")")
FILTER_OUT_OF_BAND_SQL = alerts.DISCREPANCY_BREACHES_SQL
FILTER_VOLUME_DROP_SQL = "SELECT * FROM (" + crm_reports.CRM_DAILY_VOLUME_SQL + ") WHERE alert"
JOIN_THREE_SOURCES_SQL = rec.LEGACY_PARTS_SQL + """
SELECT c.hostname, c.date, c.crm_deals, g.ga_deals, a.ads_deals FROM crm_sd c
LEFT JOIN ga_sd g ON g.hostname = c.hostname AND g.date = c.date
LEFT JOIN ads_sd a ON a.hostname = c.hostname AND a.date = c.date
"""
FILL_ZERO_SQL = ("SELECT hostname, date, crm_deals, coalesce(ga_deals, 0) AS ga_deals, "
                 "CAST(coalesce(ads_deals, 0) AS DOUBLE) AS ads_deals FROM (" + JOIN_THREE_SOURCES_SQL + ")")
JOIN_MISSING_CLICK_SQL = rec.LEGACY_PARTS_SQL + " SELECT hostname, date, crm_deals, deals_without_gclid FROM crm_sd"
AGG_ADS_DEALS_SQL = rec.LEGACY_PARTS_SQL + " SELECT hostname, date, ads_deals FROM ads_sd"
AGG_GA_DEALS_SQL = RENAME_COLUMNS_SQL
JOIN_DAY_COUNTS_SQL = "SELECT metric, yesterday, today FROM (" + alerts.VOLUME_ALERT_SQL + ")"
UNION_VIEWS_SQL = ingest.INGEST_BACKFILL_SQL
GAP_PERCENT_SQL = ("SELECT hostname, date, "
                   "CASE WHEN crm_deals <> 0 THEN round_even((100 - ga_deals / crm_deals * 100) * 10, 0) / 10 END "
                   "AS ga_gap, "
                   "CASE WHEN crm_deals <> 0 THEN round_even((100 - ads_deals / crm_deals * 100) * 10, 0) / 10 END "
                   "AS ads_gap FROM (" + FILL_ZERO_SQL + ")")
FORMAT_PERCENT_SQL = ("SELECT hostname, date, CASE WHEN ga_gap IS NOT NULL THEN printf('%.1f%%', ga_gap + 0.0) END "
                      "AS ga_vs_crm, CASE WHEN ads_gap IS NOT NULL THEN printf('%.1f%%', ads_gap + 0.0) END "
                      "AS ads_vs_crm FROM (" + GAP_PERCENT_SQL + ")")
PARSE_PERCENT_SQL = ("SELECT hostname, date, TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE) AS ads_gap "
                     "FROM (" + FORMAT_PERCENT_SQL + ")")
RATIO_PERCENT_SQL = "SELECT date, ratio FROM (" + crm_reports.CRM_DAILY_VOLUME_SQL + ")"
VOLUME_MESSAGE_SQL = ("SELECT date, printf('Yesterday''s CRM export holds %.1f%% of the previous day''s rows; "
                      "check the integration.', ratio) AS message FROM (" + crm_reports.CRM_DAILY_VOLUME_SQL +
                      ") WHERE alert")
DISCREPANCY_DIGEST_SQL = alerts.DISCREPANCY_ALERT_SQL
