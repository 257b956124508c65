"""Reports over the CRM export: data quality, volumes and deal behaviour.

Every report aggregates in two levels where it needs distinct values or
multiplicities: first to (group, value) with a map-side partial aggregate,
then to the group. A site or deal holding a third of all rows is thereby
split over many tasks before any group meets in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crosstally.functions import sql
from crosstally.functions.expressions import (
    as_date, date_lit, ratio_percent, strip_ws, url_host, usable_click, utc_date,
)
from crosstally.operators import series
from crosstally.operators.crm import paid_deals, with_host
from crosstally.sources.schemas import CRM

CRM_COLUMNS = CRM.fieldNames()


def url_hostnames(crm: DataFrame) -> DataFrame:
    """Each distinct landing-page URL with its host (distinct first, then parse)."""
    return (crm.where(F.col("url").isNotNull()).select("url").distinct()
            .select("url", url_host("url").alias("hostname")))


def late_rows(crm: DataFrame) -> DataFrame:
    """Per deal date: rows, rows exported more than a day late, and the largest delay."""
    delay = F.datediff(utc_date("exported_at"), F.col("date"))
    return crm.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 1).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay"),
    )


def deal_repeat_counts(crm: DataFrame) -> DataFrame:
    """Per paid site-day: records, deal ids, distinct deals and exact repeats."""
    keys = ["hostname", "date"]
    per_row = (paid_deals(crm).groupBy(*keys, *[c for c in CRM_COLUMNS if c != "date"])
               .agg(F.count(F.lit(1)).alias("n")))
    return per_row.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("records"),
        F.sum(F.when(F.col("deal_id").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("deal_ids"),
        F.count_distinct("deal_id").alias("distinct_deals"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def duplicate_click_ids(crm: DataFrame) -> DataFrame:
    """Usable click ids claimed by two or more distinct deals."""
    return (crm.where(usable_click("click_id"))
            .groupBy("click_id").agg(
                F.count_distinct("deal_id").alias("deals"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .where(F.col("deals") >= 2))


def channel_mix(crm: DataFrame) -> DataFrame:
    """Per day and normalised channel: rows, exact spellings and raw variants."""
    norm = F.lower(strip_ws("utm_source"))
    channel = F.when(norm.isNull() | (norm == ""), F.lit("(none)")).otherwise(norm)
    per_raw = (crm.select("date", channel.alias("channel"), "utm_source")
               .groupBy("date", "channel", "utm_source").agg(F.count(F.lit(1)).alias("n")))
    return per_raw.groupBy("date", "channel").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("utm_source") == F.col("channel"), F.col("n")).otherwise(0)).cast("long")
        .alias("exact_rows"),
        F.count(F.lit(1)).alias("variants"),
    )


def stage_transitions(crm: DataFrame) -> DataFrame:
    """Per day and (previous, current) stage pair: rows and distinct deals."""
    return crm.groupBy("date", "previous_stage", "current_stage").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("deal_id").alias("deals"))


def _lags(crm: DataFrame) -> DataFrame:
    return (with_host(crm).where(F.col("lead_date").isNotNull() & F.col("hostname").isNotNull())
            .select("hostname", F.datediff("date", "lead_date").alias("lag")))


def lead_to_deal_lag(crm: DataFrame) -> DataFrame:
    """Per host: exact min, median, max and mean days from lead to deal.

    The median is the smallest lag whose running count reaches half the
    host's rows. Rows are first counted per (host, lag), so the running sum
    runs over distinct lags only, never over a host's raw rows.
    """
    per_lag = _lags(crm).groupBy("hostname", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = W.partitionBy("hostname").orderBy("lag").rowsBetween(W.unboundedPreceding, W.currentRow)
    totals = W.partitionBy("hostname")
    ranked = per_lag.select(
        "hostname", "lag", "n",
        F.sum("n").over(w).alias("running"), F.sum("n").over(totals).alias("total"))
    return ranked.groupBy("hostname").agg(
        F.first("total").cast("long").alias("rows"),
        F.min("lag").cast("int").alias("min_lag"),
        F.min(F.when(F.col("running") * 2 >= F.col("total"), F.col("lag"))).cast("int").alias("median_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_lag"),
    )


def lag_quantiles_approx(crm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: approximate 50th, 90th and 99th lag percentiles and the exact row count.

    Each percentile is a lag that occurs in the data, with rank error at most
    ``1 / accuracy`` of the host's rows, from a mergeable quantile sketch.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (_lags(crm).groupBy("hostname")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("hostname", "rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def unsent_conversions(crm: DataFrame) -> DataFrame:
    """Per paid site-day: clicked deals, those reported back, and the rest."""
    rows = paid_deals(crm).where(F.col("deal_id").isNotNull() & usable_click("click_id"))
    per_deal = rows.groupBy("hostname", "date", "deal_id").agg(
        F.max(F.coalesce(F.col("conversion_sent"), F.lit(False)).cast("int")).alias("sent"))
    return per_deal.groupBy("hostname", "date").agg(
        F.count(F.lit(1)).alias("clicked_deals"),
        F.sum("sent").cast("long").alias("sent_deals"),
    ).withColumn("unsent_deals", F.col("clicked_deals") - F.col("sent_deals"))


def missing_click_counts(crm_set: DataFrame) -> DataFrame:
    """Per site-day of a CRM set: records, NULL click ids and blank ones."""
    blank = strip_ws("click_id").isin("", "0")
    return crm_set.groupBy("hostname", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("click_id").isNull()).alias("null_click"),
        F.count_if(F.coalesce(blank, F.lit(False))).alias("blank_click"),
    ).withColumn("share_missing", (F.col("null_click") + F.col("blank_click")) / F.col("rows"))


def missing_click_share(crm: DataFrame) -> DataFrame:
    return missing_click_counts(paid_deals(crm))


def daily_volume(crm: DataFrame, min_pct: float = 70.0) -> DataFrame:
    """Every calendar day of the export: rows, the day before, ratio and alert."""
    counts = crm.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    days = series.calendar(series.span(counts))
    filled = series.zero_filled(counts, days, ["date"])
    out = series.with_previous(filled, [])
    ratio = ratio_percent("rows", "previous_rows")
    return out.select("date", "rows", "previous_rows", ratio.alias("ratio"),
                      F.coalesce(ratio < min_pct, F.lit(False)).alias("alert"))


def host_day_counts(crm_rows: DataFrame, crm_all: DataFrame) -> DataFrame:
    """Rows per (host, day), zero-filled over the whole export's date span."""
    counts = crm_rows.groupBy("hostname", "date").agg(F.count(F.lit(1)).alias("rows"))
    hosts = counts.select("hostname").distinct()
    grid = series.calendar_grid(hosts, series.span(crm_all))
    return series.zero_filled(counts, grid, ["hostname", "date"])


def site_volume_alert(crm: DataFrame, min_pct: float = 70.0, min_prev: int = 20) -> DataFrame:
    """Site-days whose record count fell below ``min_pct`` of a busy day before.

    Only the days after busy ones (``min_prev`` records or more) are looked at,
    up to the last day of the export; without records they count 0.
    """
    counts = (with_host(crm).where(F.col("hostname").isNotNull())
              .groupBy("hostname", "date").agg(F.count(F.lit(1)).alias("rows")))
    after = counts.where(F.col("rows") >= min_prev).select(
        "hostname", F.date_add("date", 1).alias("date"), F.col("rows").alias("previous_rows"))
    within = series.with_span(after, series.span(crm)).where(F.col("date") <= F.col("last"))
    ratio = ratio_percent("rows", "previous_rows")
    return (within.join(counts, ["hostname", "date"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
            .select("hostname", "date", "rows", "previous_rows", ratio.alias("ratio")).where(F.col("ratio") < min_pct))


def dark_sites(crm: DataFrame, as_of: dt.date | str, min_silent: int = 2) -> DataFrame:
    """Hosts whose last record before the run date is ``min_silent`` or more days old."""
    day = as_date(as_of) - dt.timedelta(days=1)
    hosted = with_host(crm.where(F.col("date") <= date_lit(day))).where(F.col("hostname").isNotNull())
    last = hosted.groupBy("hostname").agg(F.max("date").alias("last_date"))
    return (last.withColumn("days_silent", F.datediff(date_lit(day), F.col("last_date")).cast("int"))
            .where(F.col("days_silent") >= min_silent))


def paid_host_day_counts(crm: DataFrame) -> DataFrame:
    """Paid CRM rows per (host, day), zero-filled over the export's span."""
    return host_day_counts(paid_deals(crm), crm)


def volume_zscore(crm: DataFrame, days: int = 28) -> DataFrame:
    """Each site-day's paid volume scored against its previous ``days`` days.

    The window is per host over one row per calendar day, so a partition
    holds one host's days, not its records.
    """
    filled = paid_host_day_counts(crm)
    first = series.span(crm).select(F.col("first").alias("span_first"))
    w = W.partitionBy("hostname").orderBy("date").rowsBetween(-days, -1)
    scored = filled.select(
        "hostname", "date", "rows",
        F.avg("rows").over(w).alias("mean_28d"), F.stddev_samp("rows").over(w).alias("std_28d"))
    eligible = series.with_span(scored, first).where(
        F.col("date") >= F.date_add("span_first", days)).drop("span_first")
    return eligible.withColumn(
        "z", F.when(F.col("std_28d") != 0, (F.col("rows") - F.col("mean_28d")) / F.col("std_28d")))


def seasonal_baseline(crm: DataFrame, factor: float = 0.7, min_base: float = 10.0) -> DataFrame:
    """Each site-day's paid volume against the median of the same weekday over four weeks."""
    filled = paid_host_day_counts(crm)
    first = series.span(crm).select(F.col("first").alias("span_first"))
    w = W.partitionBy("hostname").orderBy("date")
    weeks = F.array_sort(F.array(*[F.lag("rows", 7 * k).over(w) for k in (1, 2, 3, 4)]))
    based = filled.select("hostname", "date", "rows", weeks.alias("weeks"))
    eligible = series.with_span(based, first).where(
        F.col("date") >= F.date_add("span_first", 28)).drop("span_first")
    baseline = (F.col("weeks")[1] + F.col("weeks")[2]) / 2.0
    return eligible.select(
        "hostname", "date", "rows", baseline.alias("baseline"),
        ((baseline >= min_base) & (F.col("rows") < factor * baseline)).alias("alert"))


def missed_paid_deals(crm: DataFrame, channel: str = "adwords") -> DataFrame:
    """Per site-day: paid deals under the exact channel test and under a forgiving one.

    The reconciliation keeps only records whose channel is exactly
    ``channel``; spelling variants (other case, stray white space) drop out
    and make the CRM look short. This report shows, per site and day, the
    deal ids counted both ways and the records the exact test misses.
    """
    norm = F.lower(strip_ws("utm_source")) == channel
    rows = with_host(crm.where(norm)).where(F.col("hostname").isNotNull())
    exact = F.col("utm_source") == channel
    return rows.groupBy("hostname", "date").agg(
        F.count(F.when(exact, F.col("deal_id"))).alias("exact_deals"),
        F.count("deal_id").alias("normalised_deals"),
        F.count_if(~exact).alias("missed_records"),
    )


def distinct_visitors_approx(crm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct analytics client ids per host and month (HyperLogLog++)."""
    rows = with_host(crm).where(F.col("google_client_id").isNotNull() & F.col("hostname").isNotNull())
    return (rows.groupBy("hostname", F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("google_client_id", rsd).alias("visitors")))


URL_HOSTNAME_SQL = ("SELECT url, " + sql.HOST + " AS hostname FROM (SELECT DISTINCT url FROM crm "
                    "WHERE url IS NOT NULL)")

CRM_LATE_ROWS_SQL = """
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', exported_at) AS DATE) - date > 1) AS late_rows,
       CAST(max(CAST(timezone('UTC', exported_at) AS DATE) - date) AS INTEGER) AS max_delay
FROM crm GROUP BY date
"""

DEAL_REPEAT_COUNTS_SQL = """
SELECT hostname, date, count(*) AS records, count(deal_id) AS deal_ids,
       count(DISTINCT deal_id) AS distinct_deals,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM """ + sql.PAID_CRM + """) d
                   WHERE d.hostname = p.hostname AND d.date = p.date) AS repeated_rows
FROM """ + sql.PAID_CRM + """ p GROUP BY hostname, date
"""

DUPLICATE_CLICK_IDS_SQL = """
SELECT click_id, count(DISTINCT deal_id) AS deals, min(date) AS first_date, max(date) AS last_date
FROM crm WHERE click_id IS NOT NULL AND click_id NOT IN ('', '0')
GROUP BY click_id HAVING count(DISTINCT deal_id) >= 2
"""

CHANNEL_MIX_SQL = """
WITH c AS (
  SELECT date, utm_source,
         CASE WHEN coalesce(lower(regexp_replace(utm_source, '^\\s+|\\s+$', '', 'g')), '') = '' THEN '(none)'
              ELSE lower(regexp_replace(utm_source, '^\\s+|\\s+$', '', 'g')) END AS channel
  FROM crm
)
SELECT date, channel, count(*) AS rows, count(*) FILTER (WHERE utm_source = channel) AS exact_rows,
       count(DISTINCT utm_source) + max(CASE WHEN utm_source IS NULL THEN 1 ELSE 0 END) AS variants
FROM c GROUP BY date, channel
"""

STAGE_TRANSITIONS_SQL = """
SELECT date, previous_stage, current_stage, count(*) AS rows, count(DISTINCT deal_id) AS deals
FROM crm GROUP BY date, previous_stage, current_stage
"""

_LAGS_SQL = ("(SELECT hostname, date - lead_date AS lag FROM " + sql.HOSTED_CRM +
             " WHERE lead_date IS NOT NULL AND hostname IS NOT NULL)")

LEAD_TO_DEAL_LAG_SQL = """
WITH l AS """ + _LAGS_SQL + """, s AS (
  SELECT hostname, lag, row_number() OVER (PARTITION BY hostname ORDER BY lag) AS pos,
         count(*) OVER (PARTITION BY hostname) AS n FROM l
)
SELECT hostname, max(n) AS rows, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(min(lag) FILTER (WHERE pos * 2 >= n) AS INTEGER) AS median_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, avg(lag) AS mean_lag
FROM s GROUP BY hostname
"""

UNSENT_CONVERSIONS_SQL = """
SELECT hostname, date, count(DISTINCT deal_id) AS clicked_deals,
       count(DISTINCT deal_id) FILTER (WHERE conversion_sent) AS sent_deals,
       count(DISTINCT deal_id) - count(DISTINCT deal_id) FILTER (WHERE conversion_sent) AS unsent_deals
FROM """ + sql.PAID_CRM + """
WHERE deal_id IS NOT NULL AND click_id IS NOT NULL AND click_id NOT IN ('', '0')
GROUP BY hostname, date
"""

MISSING_CLICK_SHARE_SQL = """
SELECT hostname, date, count(*) AS rows, count(*) FILTER (WHERE click_id IS NULL) AS null_click,
       count(*) FILTER (WHERE regexp_replace(click_id, '^\\s+|\\s+$', '', 'g') IN ('', '0')) AS blank_click,
       (count(*) FILTER (WHERE click_id IS NULL)
        + count(*) FILTER (WHERE regexp_replace(click_id, '^\\s+|\\s+$', '', 'g') IN ('', '0'))) / count(*) AS share_missing
FROM """ + sql.PAID_CRM + """ GROUP BY hostname, date
"""

CRM_DAILY_VOLUME_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM crm),
c AS (SELECT date, count(*) AS n FROM crm GROUP BY date),
s AS (SELECT d.date, coalesce(c.n, 0) AS rows, coalesce(p.n, 0) AS previous_rows
      FROM days d LEFT JOIN c ON c.date = d.date LEFT JOIN c p ON p.date = d.date - 1)
SELECT date, rows, previous_rows,
       CASE WHEN previous_rows <> 0 THEN round(rows / previous_rows * 100, 1) END AS ratio,
       coalesce(CASE WHEN previous_rows <> 0 THEN round(rows / previous_rows * 100, 1) END < 70, false) AS alert
FROM s
"""

_HOST_DAYS_SQL = """
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM crm),
c AS (SELECT hostname, date, count(*) AS n FROM {rows} GROUP BY hostname, date),
grid AS (SELECT h.hostname, d.date FROM (SELECT DISTINCT hostname FROM c) h CROSS JOIN days d),
f AS (SELECT g.hostname, g.date, coalesce(c.n, 0) AS rows FROM grid g
      LEFT JOIN c ON c.hostname = g.hostname AND c.date = g.date)
"""

SITE_VOLUME_ALERT_SQL = "WITH " + _HOST_DAYS_SQL.format(
    rows="(SELECT * FROM " + sql.HOSTED_CRM + " WHERE hostname IS NOT NULL)") + """,
s AS (SELECT f.hostname, f.date, f.rows, coalesce(p.rows, 0) AS previous_rows
      FROM f LEFT JOIN f p ON p.hostname = f.hostname AND p.date = f.date - 1)
SELECT hostname, date, rows, previous_rows, round(rows / previous_rows * 100, 1) AS ratio
FROM s WHERE previous_rows >= 20 AND round(rows / previous_rows * 100, 1) < 70
"""

DARK_SITES_SQL = """
WITH h AS (SELECT hostname, max(date) AS last_date FROM """ + sql.HOSTED_CRM + """
           WHERE hostname IS NOT NULL AND date <= """ + sql.AS_OF + """ - 1 GROUP BY hostname)
SELECT hostname, last_date, CAST((""" + sql.AS_OF + """ - 1) - last_date AS INTEGER) AS days_silent
FROM h WHERE (""" + sql.AS_OF + """ - 1) - last_date >= 2
"""

SITE_VOLUME_ZSCORE_SQL = "WITH " + _HOST_DAYS_SQL.format(rows=sql.PAID_CRM) + """,
w AS (
  SELECT hostname, date, rows,
         avg(rows) OVER (PARTITION BY hostname ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28d,
         stddev_samp(rows) OVER (PARTITION BY hostname ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28d
  FROM f
)
SELECT hostname, date, rows, mean_28d, std_28d,
       CASE WHEN std_28d <> 0 THEN (rows - mean_28d) / std_28d END AS z
FROM w WHERE date >= (SELECT min(date) FROM crm) + 28
"""

SEASONAL_BASELINE_ALERT_SQL = "WITH " + _HOST_DAYS_SQL.format(rows=sql.PAID_CRM) + """,
w AS (
  SELECT hostname, date, rows,
         list_sort([lag(rows, 7) OVER o, lag(rows, 14) OVER o, lag(rows, 21) OVER o, lag(rows, 28) OVER o]) AS wk
  FROM f WINDOW o AS (PARTITION BY hostname ORDER BY date)
)
SELECT hostname, date, rows, (wk[2] + wk[3]) / 2.0 AS baseline,
       (wk[2] + wk[3]) / 2.0 >= 10 AND rows < 0.7 * ((wk[2] + wk[3]) / 2.0) AS alert
FROM w WHERE date >= (SELECT min(date) FROM crm) + 28
"""

MISSED_PAID_DEALS_SQL = """
SELECT hostname, date, count(deal_id) FILTER (WHERE utm_source = 'adwords') AS exact_deals,
       count(deal_id) AS normalised_deals, count(*) FILTER (WHERE utm_source <> 'adwords') AS missed_records
FROM """ + sql.HOSTED_CRM + """ c
WHERE lower(regexp_replace(utm_source, '^\\s+|\\s+$', '', 'g')) = 'adwords' AND hostname IS NOT NULL
GROUP BY hostname, date
"""
