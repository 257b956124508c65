"""Build the analytics conversion report from raw hits.

The analytics service used to be queried once per registered view and day.
Here all views and days come from one scan of the hit table: hits are
filtered, pre-aggregated per view, day and report dimensions (a map-side
partial aggregate, so a host with a tenth of all hits is split across
tasks), then matched to the view registry.

A (view, day) fails when any of its hits, of any category, carries an event
count that is not a whole number in digits; such a view gives no rows for
that day, as a failed request would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import (
    CONVERSION_CATEGORY, PAID_MEDIUM, as_date, compact_date, date_lit, day_text, digits_to_long, is_digits,
)
from crosstally.session import materialize, run_folder
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import ANALYTICS_REPORT, REPORT_DIMENSIONS

PAID_FILTERS = {"eventCategory": CONVERSION_CATEGORY, "sourceMedium": PAID_MEDIUM}
# Metrics that count hits, or the different values of a column. Any other metric is the sum of the column it names.
HIT_COUNT = "hits"
DISTINCT_METRICS = {"actions": "eventAction"}


def filter_condition(filters: dict[str, str] | Column | None) -> Column:
    """AND of exact, case-sensitive column = value matches, or any Column."""
    if filters is None:
        return F.lit(True)
    if isinstance(filters, Column):
        return filters
    cond = F.lit(True)
    for name, value in filters.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def hits_in_days(hits: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Hits whose 'yyyyMMdd' date text lies in [first, last].

    The test is on the stored text, so it reaches the Parquet scan as a
    pushed filter and prunes date partitions.
    """
    if first is not None and first == last:
        return hits.where(F.col("date") == day_text(first))
    cond = F.col("date").rlike("^[0-9]{8}$")
    if first is not None:
        cond = cond & (F.col("date") >= day_text(first))
    if last is not None:
        cond = cond & (F.col("date") <= day_text(last))
    return hits.where(cond)


def failed_view_days(hits: DataFrame) -> DataFrame:
    """(viewId, date text) pairs with at least one unusable event count."""
    return (hits.where(~is_digits("totalEvents"))
            .select("viewId", "date").distinct())


def registry(views: DataFrame) -> DataFrame:
    """The view registry, duplicates kept."""
    return views.select("viewId")


def conversion_report(hits: DataFrame, views: DataFrame, first: dt.date | None = None,
                      last: dt.date | None = None, dimensions: str | list[str] | None = None,
                      filters: dict[str, str] | Column | None = None, keep_view: bool = False,
                      metrics: str | list[str] = "totalEvents") -> DataFrame:
    """Metrics by dimensions (one name or a list of either), for registered views and a day range.

    A metric is the sum of the column it names, ``hits`` or one of ``DISTINCT_METRICS``.
    A view listed k times in the registry contributes its rows k times, which distinct counts don't show;
    unlisted views give nothing, nor do hits of impossible days. Repeated names collapse. With
    ``keep_view`` the rows stay per view; otherwise views are dropped and
    equal rows of different views all stay (``dimensions`` defaults to the
    eight report dimensions) or are summed (an explicit dimension list).
    """
    dimensions, metrics = ([x] if isinstance(x, str) else x for x in (dimensions, metrics))
    dims, metrics = list(dict.fromkeys(dimensions or REPORT_DIMENSIONS)), list(dict.fromkeys(metrics))
    per_row = dimensions is None or keep_view
    sums = {m: F.lit(1) if m == HIT_COUNT else digits_to_long(m) for m in metrics if m not in DISTINCT_METRICS}
    distinct = [m for m in metrics if m in DISTINCT_METRICS]
    scoped = hits_in_days(hits, first, last)
    wanted = scoped.where(filter_condition(PAID_FILTERS if filters is None else filters))
    group = ["viewId", "date"] + [d for d in dims if d != "date"]
    # Rows that sum up several views keep the values to be counted until those meet.
    apart = [] if per_row else [c for m in distinct if (c := DISTINCT_METRICS[m]) not in group]
    counts = [F.count_distinct(DISTINCT_METRICS[m]).alias(m) for m in distinct]
    partial = wanted.groupBy(*group, *apart).agg(
        F.count(F.lit(1)).alias("_hits"), *(F.sum(c).alias(m) for m, c in sums.items()), *(counts if per_row else []))
    # The failed pairs are few (at most views x days); adaptive execution measures
    # them after their shuffle and broadcasts them, without a separate counting scan.
    usable = partial.join(failed_view_days(scoped), ["viewId", "date"], "left_anti")
    listed = usable.join(registry(views), "viewId")
    typed = listed.withColumn("date", compact_date("date")).where(F.col("date").isNotNull())
    if per_row:
        return typed.select(*(["viewId"] if keep_view else []), *dims, *metrics)
    return typed.groupBy(*dims).agg(*(F.sum(m).alias(m) for m in sums), *counts).select(*dims, *metrics)


def daily_report(hits: DataFrame, views: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The paid-search conversion report for the day before ``as_of``."""
    day = as_date(as_of) - dt.timedelta(days=1)
    return conversion_report(hits, views, day, day).select(*ANALYTICS_REPORT.fieldNames())


def backfill_report(hits: DataFrame, views: DataFrame, first: dt.date | str | None = None,
                    last: dt.date | str | None = None) -> DataFrame:
    """The conversion report of every day in [first, last] in one pass."""
    first = as_date(first) if first is not None else None
    last = as_date(last) if last is not None else None
    return conversion_report(hits, views, first, last).select(*ANALYTICS_REPORT.fieldNames())


def view_status(hits: DataFrame, views: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Per registered view and calendar day: hits, bad hits, status, listing count.

    Days run from the smallest to the largest hit date; with ``day`` only that
    day counts, and a view without hits on it is empty. The counts per view and day
    are stored first, so the hits are scanned once.
    """
    typed = hits.select("viewId", compact_date("date").alias("date"),
                        (~is_digits("totalEvents")).alias("bad"))
    counts = typed.groupBy("viewId", "date").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("bad").alias("bad_hits"))
    listed = views.groupBy("viewId").agg(F.count(F.lit(1)).alias("listed"))
    if day is None:
        counts = materialize(counts, f"{run_folder(hits.sparkSession, 'view-status')}/counts")
        span = counts.agg(F.min("date").alias("first"), F.max("date").alias("last"))
        grid = (listed.withColumn("k", F.lit(1)).join(span.withColumn("k", F.lit(1)), "k")
                .where(F.col("first").isNotNull())
                .select("viewId", "listed", F.explode(F.sequence("first", "last")).alias("date")))
    else:
        grid = listed.withColumn("date", date_lit(day))
    out = grid.join(counts, ["viewId", "date"], "left").select(
        "viewId", "date",
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("bad_hits", F.lit(0)).cast("long").alias("bad_hits"),
        "listed",
    )
    status = (F.when(F.col("bad_hits") > 0, "failed")
              .when(F.col("hits") == 0, "empty").otherwise("ok"))
    return out.select("viewId", "date", "hits", "bad_hits", status.alias("status"),
                      F.col("listed").cast("long").alias("listed"))


def latest_hit_day(hits: DataFrame) -> dt.date | None:
    return hits.agg(F.max(compact_date("date"))).first()[0]


def append_report(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append a day's rows to the stored report after checking its schema."""
    sink.append_rows(spark, rows.select(*ANALYTICS_REPORT.fieldNames()), path, ["date"])


def replace_report_days(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the stored report's partitions for the days ``rows`` covers."""
    sink.replace_partitions(spark, rows.select(*ANALYTICS_REPORT.fieldNames()), path, ["date"])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return sink.read_table(spark, path, ANALYTICS_REPORT)


def write_status(spark: SparkSession, status: DataFrame, path: str) -> None:
    sink.replace_partitions(spark, status, path, ["date"])


_DAY = "(SELECT max(strptime(date, '%Y%m%d'))::DATE FROM hits WHERE regexp_full_match(date, '[0-9]{8}'))"

# The default day's report (the last hit date), as a DuckDB query.
DAILY_INGEST_SQL = """
WITH h AS (SELECT * FROM hits WHERE date = strftime(""" + _DAY + """, '%Y%m%d')),
bad AS (SELECT DISTINCT viewId, date FROM h
        WHERE totalEvents IS NULL OR NOT regexp_full_match(totalEvents, '[0-9]+')),
rep AS (
  SELECT viewId, date, hostname, eventAction, eventLabel, adwordsCustomerID, adwordsCampaignID,
         adwordsAdGroupID, adwordsCreativeID, sum(CAST(totalEvents AS BIGINT)) AS totalEvents
  FROM h WHERE eventCategory = 'Bitrix_conversions' AND sourceMedium = 'google / cpc'
    AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.viewId = h.viewId AND b.date = h.date)
  GROUP BY ALL
)
SELECT strptime(r.date, '%Y%m%d')::DATE AS date, hostname, eventAction, eventLabel, adwordsCustomerID,
       adwordsCampaignID, adwordsAdGroupID, adwordsCreativeID, CAST(totalEvents AS BIGINT) AS totalEvents
FROM rep r JOIN report_views v ON v.viewId = r.viewId
"""

# Every day's report over the whole hit span, as a DuckDB query.
INGEST_BACKFILL_SQL = """
WITH h AS (SELECT * FROM hits WHERE regexp_full_match(date, '[0-9]{8}')),
bad AS (SELECT DISTINCT viewId, date FROM h
        WHERE totalEvents IS NULL OR NOT regexp_full_match(totalEvents, '[0-9]+')),
rep AS (
  SELECT viewId, date, hostname, eventAction, eventLabel, adwordsCustomerID, adwordsCampaignID,
         adwordsAdGroupID, adwordsCreativeID, sum(CAST(totalEvents AS BIGINT)) AS totalEvents
  FROM h WHERE eventCategory = 'Bitrix_conversions' AND sourceMedium = 'google / cpc'
    AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.viewId = h.viewId AND b.date = h.date)
  GROUP BY ALL
)
SELECT strptime(r.date, '%Y%m%d')::DATE AS date, hostname, eventAction, eventLabel, adwordsCustomerID,
       adwordsCampaignID, adwordsAdGroupID, adwordsCreativeID, CAST(totalEvents AS BIGINT) AS totalEvents
FROM rep r JOIN report_views v ON v.viewId = r.viewId
"""

# Per registered view and day: hit counts and delivery status, as a DuckDB query.
VIEW_STATUS_SQL = """
WITH h AS (SELECT viewId, strptime(date, '%Y%m%d')::DATE AS date,
                  totalEvents IS NULL OR NOT regexp_full_match(totalEvents, '[0-9]+') AS bad FROM hits),
span AS (SELECT min(date) AS f, max(date) AS l FROM h),
days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
listed AS (SELECT viewId, count(*) AS listed FROM report_views GROUP BY viewId),
counts AS (SELECT viewId, date, count(*) AS hits, count(*) FILTER (WHERE bad) AS bad_hits FROM h GROUP BY ALL)
SELECT l.viewId, d.date, coalesce(c.hits, 0) AS hits, coalesce(c.bad_hits, 0) AS bad_hits,
       CASE WHEN coalesce(c.bad_hits, 0) > 0 THEN 'failed' WHEN coalesce(c.hits, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       l.listed
FROM listed l CROSS JOIN days d LEFT JOIN counts c ON c.viewId = l.viewId AND c.date = d.date
"""

# The fixed general report: date, host and medium for conversion events, as a DuckDB query.
ANALYTICS_REPORT_SQL = """
WITH h AS (SELECT * FROM hits WHERE regexp_full_match(date, '[0-9]{8}')),
bad AS (SELECT DISTINCT viewId, date FROM h
        WHERE totalEvents IS NULL OR NOT regexp_full_match(totalEvents, '[0-9]+')),
per_view AS (
  SELECT viewId, date, hostname, sourceMedium, sum(CAST(totalEvents AS BIGINT)) AS ev
  FROM h WHERE eventCategory = 'Bitrix_conversions'
    AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.viewId = h.viewId AND b.date = h.date)
  GROUP BY ALL
)
SELECT strptime(p.date, '%Y%m%d')::DATE AS date, hostname, sourceMedium, CAST(sum(ev) AS BIGINT) AS totalEvents
FROM per_view p JOIN report_views v ON v.viewId = p.viewId
GROUP BY ALL
"""

# Daily traffic by event category with a sum, a count and a distinct count, as a DuckDB query.
TRAFFIC_REPORT_SQL = """
WITH h AS (SELECT *, try_strptime(date, '%Y%m%d')::DATE AS d FROM hits WHERE regexp_full_match(date, '[0-9]{8}')),
bad AS (SELECT DISTINCT viewId, date FROM h
        WHERE totalEvents IS NULL OR NOT regexp_full_match(totalEvents, '[0-9]+'))
SELECT d AS date, eventCategory, CAST(sum(CAST(totalEvents AS BIGINT)) AS BIGINT) AS totalEvents, count(*) AS hits,
       count(DISTINCT eventAction) AS actions
FROM h JOIN report_views v ON v.viewId = h.viewId
WHERE d IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.viewId = h.viewId AND b.date = h.date)
GROUP BY ALL
"""
