"""Alerts: the ads-versus-CRM discrepancy digest and the CRM volume check.

Both alerts end as rows of an outbox table, one message per active
recipient of the rule, so mail delivery is a separate, replayable step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import (
    as_date, date_lit, parse_percent, ratio_percent, strip_ws,
)
from crosstally.plans.reconcile import RECONCILE_CORRECTED_SQL, RECONCILE_SQL, STAT_COLUMNS
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import OUTBOX

SUBJECT = "CRM & Ads Integration Alerting"
RULES = ("discrepancy", "volume")
DIGEST_HEADING = "Integration problems as of "
CHANGES_RULE = "discrepancy_changes"
CHANGES_HEADING = "Integration problems that began or ended by "
VOLUME_TEMPLATE = ("Yesterday's CRM export holds %.1f%% of the previous day's rows; "
                   "check the integration.")


def breach_flag(stats: DataFrame, tolerance: float = 10.0):
    """True when a statistics row's ads gap lies outside +-tolerance.

    The gap is the number before '%' in ``ads_vs_crm``. NaN text never
    breaches. A NULL gap breaches only when the CRM has no deals but the ad
    platform reports some.
    """
    gap = parse_percent(F.col("ads_vs_crm"))
    outside = ~F.isnan(gap) & ((gap > tolerance) | (gap < -tolerance))
    no_crm = F.col("ads_vs_crm").isNull() & (F.col("crm_deals") == 0) & (F.col("ads_deals") > 0)
    return F.coalesce(outside, F.lit(False)) | F.coalesce(no_crm, F.lit(False))


def breaches(stats: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Statistics rows outside the band, columns unchanged; no date filter."""
    return stats.where(breach_flag(stats, tolerance)).select(*STAT_COLUMNS)


def _fmt(c: str):
    col = F.round(c, 2) if c == "ads_deals" else F.col(c)
    return F.coalesce(col.cast("string"), F.lit("NULL"))


def digest(breach_rows: DataFrame, as_of: dt.date | str, max_rows: int = 100) -> DataFrame:
    """Exactly one digest row: breach count, rows listed and the message body.

    The listing is the ``max_rows`` largest absolute gaps (NULL gaps first),
    then host and date. Spark takes them with a bounded top-k, so no more
    than ``max_rows`` rows ever meet in one task, however many breaches exist.
    """
    as_of = as_date(as_of)
    gap = parse_percent(F.col("ads_vs_crm"))
    keyed = breach_rows.select(
        F.col("ads_vs_crm").isNotNull().alias("has_gap"),
        (-F.abs(gap)).alias("neg_abs_gap"), "hostname", "date",
        F.concat_ws(" | ", *[_fmt(c) for c in STAT_COLUMNS]).alias("line"),
    )
    top = keyed.orderBy("has_gap", "neg_abs_gap", "hostname", "date").limit(max_rows)
    listing = top.agg(
        F.sort_array(F.collect_list(F.struct("has_gap", "neg_abs_gap", "hostname", "date", "line")))
        .alias("entries")
    ).select(F.transform("entries", lambda e: e["line"]).alias("lines"))
    count = breach_rows.agg(F.count(F.lit(1)).alias("breach_count"))
    heading = F.lit(DIGEST_HEADING + as_of.isoformat() + "\n" + " | ".join(STAT_COLUMNS))
    return (count.withColumn("k", F.lit(1)).join(listing.withColumn("k", F.lit(1)), "k")
            .select(
                date_lit(as_of).alias("as_of"),
                F.col("breach_count").cast("long").alias("breach_count"),
                F.least(F.col("breach_count"), F.lit(max_rows)).cast("long").alias("listed"),
                F.when(F.size("lines") > 0,
                       F.concat(heading, F.lit("\n"), F.array_join("lines", "\n")))
                .otherwise(heading).alias("body"),
            ))


def volume_check(crm: DataFrame, as_of: dt.date | str, min_pct: float = 70.0) -> DataFrame:
    """One row comparing the CRM rows of ``as_of - 1`` with ``as_of - 2``.

    ``today`` counts rows dated ``as_of - 1`` and ``yesterday`` those dated
    ``as_of - 2``; the names are the ones downstream readers know. Both come
    from one scan that reads only the two days. ``diff`` is rounded before
    it is compared with ``min_pct``.
    """
    as_of = as_date(as_of)
    d1, d2 = as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=2)
    counts = crm.where(F.col("date").isin(date_lit(d1), date_lit(d2))).agg(
        F.count_if(F.col("date") == date_lit(d2)).alias("yesterday"),
        F.count_if(F.col("date") == date_lit(d1)).alias("today"),
    )
    diff = ratio_percent("today", "yesterday")
    return counts.select(
        F.lit("count_rows").alias("metric"),
        F.col("yesterday").cast("long").alias("yesterday"),
        F.col("today").cast("long").alias("today"),
        diff.alias("diff"),
        F.coalesce(diff < min_pct, F.lit(False)).alias("alert"),
    )


def active_recipients(recipients: DataFrame) -> DataFrame:
    """Active addresses per rule, trimmed and lower-cased, each once."""
    return (recipients.where(F.col("active"))
            .select("rule", F.lower(strip_ws("recipient")).alias("recipient"))
            .where(F.col("recipient").isNotNull() & (F.col("recipient") != ""))
            .distinct())


def outbox(digest_row: DataFrame, volume_row: DataFrame, recipients: DataFrame,
           as_of: dt.date | str) -> DataFrame:
    """One message per active recipient of each rule that has something to say.

    The discrepancy digest always goes out; the volume message only when the
    volume check alerts.
    """
    as_of = as_date(as_of)
    messages = digest_row.select(F.lit("discrepancy").alias("rule"), "body").unionByName(
        volume_row.where(F.col("alert")).select(
            F.lit("volume").alias("rule"),
            F.format_string(VOLUME_TEMPLATE, F.col("diff")).alias("body"))
    )
    return messages.join(active_recipients(recipients), "rule").select(
        date_lit(as_of).alias("as_of"), "rule", "recipient",
        F.lit(SUBJECT).alias("subject"), "body",
    )


def write_outbox(spark: SparkSession, messages: DataFrame, path: str, as_of: dt.date | str | None = None,
                 rules: tuple[str, ...] = ()) -> DataFrame:
    """Replace the run date's messages of the same rules in the outbox and return all stored ones.

    ``rules`` are those that were evaluated for ``as_of``. One that has nothing to say any
    more, as when late records lift the volume, loses the messages of an earlier run.
    """
    said = {r.rule for r in messages.select("rule").distinct().collect()} if rules else set()
    sink.replace_partitions(spark, messages.select(*OUTBOX.fieldNames()), path, ["as_of", "rule"])
    for rule in set(rules) - said:
        sink.clear_partition(spark, path, {"as_of": as_date(as_of).isoformat(), "rule": rule})
    return sink.read_table(spark, path, OUTBOX)


def digest_changes(before: DataFrame, now: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Site-days that breach the band in one of two states of statistics but not in the other."""
    keys = ["hostname", "date"]
    state = lambda stats, name: stats.select(*keys, F.col("ads_vs_crm").alias(f"gap_{name}"), breach_flag(stats, tolerance).alias(name))
    both = state(before, "before").join(state(now, "now"), keys, "full")
    was, breaching = (F.coalesce(c, F.lit(False)) for c in ("before", "now"))
    return both.where(was != breaching).select(*keys, F.when(breaching, "new").otherwise("resolved").alias("change"), "gap_before", "gap_now")


def change_messages(changes: DataFrame, recipients: DataFrame, as_of: dt.date | str, max_rows: int = 100) -> DataFrame:
    """One message per active discrepancy recipient that lists the changes, ``max_rows`` at most; none without changes."""
    line = F.concat_ws(" | ", "change", *(F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in ("hostname", "date", "gap_before", "gap_now")))
    listed = changes.select("hostname", "date", line.alias("line")).orderBy("hostname", "date").limit(max_rows)
    lines = listed.agg(F.sort_array(F.collect_list(F.struct("hostname", "date", "line"))).alias("lines")).where(F.size("lines") > 0)
    body = F.concat_ws("\n", F.lit(f"{CHANGES_HEADING}{as_of}"), F.transform("lines", lambda r: r["line"]))
    people = active_recipients(recipients).where(F.col("rule") == "discrepancy").withColumn("rule", F.lit(CHANGES_RULE))
    return lines.select(F.lit(CHANGES_RULE).alias("rule"), body.alias("body")).join(people, "rule").select(
        date_lit(as_date(as_of)).alias("as_of"), "rule", "recipient", F.lit(SUBJECT).alias("subject"), "body")


_BREACH_WHERE = """
WHERE (NOT isnan(TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE))
       AND abs(TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE)) > 10)
   OR (ads_vs_crm IS NULL AND crm_deals = 0 AND ads_deals > 0)"""

# Breaching statistics rows of the default run, as a DuckDB query.
DISCREPANCY_BREACHES_SQL = "SELECT * FROM (" + RECONCILE_SQL + ") s" + _BREACH_WHERE

# The digest of the default run, as a DuckDB query.
DISCREPANCY_ALERT_SQL = """
WITH b AS (""" + DISCREPANCY_BREACHES_SQL + """),
lines AS (
  SELECT ads_vs_crm IS NOT NULL AS has_gap,
         -abs(TRY_CAST(regexp_extract(ads_vs_crm, '^([^%]*)', 1) AS DOUBLE)) AS neg_abs_gap,
         hostname, date,
         concat_ws(' | ', coalesce(hostname, 'NULL'), coalesce(CAST(date AS VARCHAR), 'NULL'),
                   coalesce(CAST(crm_deals AS VARCHAR), 'NULL'), coalesce(CAST(ga_deals AS VARCHAR), 'NULL'),
                   coalesce(CAST(round(ads_deals, 2) AS VARCHAR), 'NULL'), coalesce(ga_vs_crm, 'NULL'),
                   coalesce(ads_vs_crm, 'NULL'), coalesce(CAST(deals_without_gclid AS VARCHAR), 'NULL')) AS line
  FROM b ORDER BY has_gap, neg_abs_gap, hostname, date LIMIT 100
), params AS (SELECT max(date) + 1 AS as_of FROM crm)
SELECT p.as_of, (SELECT count(*) FROM b) AS breach_count,
       least((SELECT count(*) FROM b), 100) AS listed,
       'Integration problems as of ' || strftime(p.as_of, '%Y-%m-%d') || chr(10)
       || 'hostname | date | crm_deals | ga_deals | ads_deals | ga_vs_crm | ads_vs_crm | deals_without_gclid'
       || coalesce(chr(10) || (SELECT string_agg(line, chr(10) ORDER BY has_gap, neg_abs_gap, hostname, date)
                               FROM lines), '') AS body
FROM params p
"""

# The volume check of the default run, as a DuckDB query.
VOLUME_ALERT_SQL = """
WITH p AS (SELECT max(date) + 1 AS as_of FROM crm),
c AS (
  SELECT count(*) FILTER (WHERE date = p.as_of - 2) AS yesterday,
         count(*) FILTER (WHERE date = p.as_of - 1) AS today
  FROM crm, p
)
SELECT 'count_rows' AS metric, yesterday, today,
       CASE WHEN yesterday <> 0 THEN round(today / yesterday * 100, 1) END AS diff,
       coalesce(CASE WHEN yesterday <> 0 THEN round(today / yesterday * 100, 1) END < 70, false) AS alert
FROM c
"""

# Outbox rows of the default run, as a DuckDB query.
ALERT_OUTBOX_SQL = """
WITH d AS (""" + DISCREPANCY_ALERT_SQL + """), v AS (""" + VOLUME_ALERT_SQL + """),
people AS (
  SELECT DISTINCT rule, lower(regexp_replace(recipient, '^\\s+|\\s+$', '', 'g')) AS recipient
  FROM alert_recipients WHERE active
), messages AS (
  SELECT 'discrepancy' AS rule, body FROM d
  UNION ALL
  SELECT 'volume', printf('Yesterday''s CRM export holds %.1f%% of the previous day''s rows; check the integration.', diff)
  FROM v WHERE alert
)
SELECT (SELECT max(date) + 1 FROM crm) AS as_of, m.rule, p.recipient,
       'CRM & Ads Integration Alerting' AS subject, m.body
FROM messages m JOIN people p ON p.rule = m.rule AND p.recipient <> ''
"""


def _breaches_known_sql(day: str) -> str:
    """Corrected statistics as known on a day of the CRM export, with the breach flag ``b``."""
    known = RECONCILE_CORRECTED_SQL.replace(
        "FROM crm WHERE utm_source", f"FROM (SELECT * FROM crm WHERE CAST(timezone('UTC', exported_at) AS DATE) <= {day}) WHERE utm_source").replace(
        "FROM google_ads a", f"FROM (SELECT * FROM google_ads WHERE date < {day}) a")
    return f"(SELECT hostname, date, ads_vs_crm AS gap, hostname IN (SELECT s.hostname {_BREACH_WHERE}) AS b FROM ({known}) s)"


# Changes of the default run, as a DuckDB query.
DIGEST_CHANGES_SQL = f"""
SELECT coalesce(n.hostname, o.hostname) AS hostname, coalesce(n.date, o.date) AS date,
       CASE WHEN coalesce(n.b, false) THEN 'new' ELSE 'resolved' END AS change, o.gap AS gap_before, n.gap AS gap_now
FROM {_breaches_known_sql("(SELECT max(date) + 1 FROM crm)")} n
FULL JOIN {_breaches_known_sql("(SELECT max(date) FROM crm)")} o ON o.hostname = n.hostname AND o.date = n.date
WHERE coalesce(n.b, false) <> coalesce(o.b, false)
"""
