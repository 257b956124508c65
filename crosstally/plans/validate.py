"""Load-time validation: type the raw inputs and quarantine what does not parse.

Each loader returns the typed rows and writes two tables: the clean rows,
partitioned by date so later jobs prune by day, and a quarantine table
holding every rejected row with its reason. Nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import compact_date, digits_to_long, report_date
from crosstally.operators.crm import with_host
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import ANALYTICS_REPORT, HITS

CRM_CHECKED = ["deal_id", "date", "utm_source", "click_id", "url", "exported_at", "hostname", "issue"]


def crm_checked(crm: DataFrame) -> DataFrame:
    """Every CRM record with its host and the first problem found, if any.

    ``issue`` is 'no_host' when the URL gives no host, else 'no_deal_id'
    when the deal id is NULL, else NULL.
    """
    hosted = with_host(crm)
    issue = (F.when(F.col("hostname").isNull(), "no_host")
             .when(F.col("deal_id").isNull(), "no_deal_id"))
    return hosted.withColumn("issue", issue).select(*CRM_CHECKED)


def hits_checked(hits: DataFrame) -> DataFrame:
    """Hits with typed date and count, plus the reason a row fails (or NULL)."""
    date = compact_date("date")
    total = digits_to_long("totalEvents")
    reason = F.concat_ws(", ", F.when(date.isNull(), F.lit("date is not yyyyMMdd")),
                         F.when(total.isNull(), F.lit("totalEvents is not a whole number")))
    return hits.select(
        *[date.alias("date") if c == "date" else total.alias("totalEvents") if c == "totalEvents"
          else F.col(c) for c in HITS.fieldNames()],
        F.nullif(reason, F.lit("")).alias("reason"),
        F.col("date").alias("raw_date"), F.col("totalEvents").alias("raw_totalEvents"),
    )


def report_checked(ga: DataFrame) -> DataFrame:
    """Stored report rows with typed date and count, plus a failure reason."""
    date = report_date("date")
    total = digits_to_long("totalEvents")
    reason = F.concat_ws(", ", F.when(date.isNull(), F.lit("date is not yyyyMMdd or yyyy-MM-dd")),
                         F.when(total.isNull(), F.lit("totalEvents is not a whole number")))
    return ga.select(
        *[date.alias("date") if c == "date" else total.alias("totalEvents") if c == "totalEvents"
          else F.col(c) for c in ANALYTICS_REPORT.fieldNames()],
        F.nullif(reason, F.lit("")).alias("reason"),
        F.col("date").alias("raw_date"), F.col("totalEvents").alias("raw_totalEvents"),
    )


def split_write(spark: SparkSession, checked: DataFrame, flag: str, clean_cols: list[str],
                clean_path: str, quarantine_path: str) -> None:
    """Write flagged rows to quarantine and the rest, by date, to the clean table.

    Each write scans the input again rather than staging the checked rows:
    two column-pruned scans cost less than writing and re-reading a copy of
    the whole input, and the checks are deterministic, so every row lands in
    exactly one of the two tables.
    """
    sink.replace_table(checked.where(F.col(flag).isNotNull()), quarantine_path)
    sink.replace_table(checked.where(F.col(flag).isNull()).select(*clean_cols), clean_path, ["date"])


def load_crm(spark: SparkSession, crm: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Check the CRM export, write both tables and return every checked row."""
    split_write(spark, crm_checked(crm), "issue", CRM_CHECKED, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).select(*CRM_CHECKED)
    rejected = spark.read.parquet(quarantine_path).select(*CRM_CHECKED)
    return clean.unionByName(rejected)


def load_hits(spark: SparkSession, hits: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Type the hits, quarantine the rest; return the typed rows as stored."""
    cols = HITS.fieldNames()
    split_write(spark, hits_checked(hits), "reason", cols, clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*cols)


def load_report(spark: SparkSession, ga: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Type the stored report, quarantine the rest; return the typed rows."""
    cols = ANALYTICS_REPORT.fieldNames()
    split_write(spark, report_checked(ga), "reason", cols, clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*cols)


_HOST_SQL = (r"nullif(regexp_extract(regexp_replace(url, '^\s+|\s+$', '', 'g'), "
             r"'^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '')")

# Every CRM record with host and issue, as a DuckDB query.
CRM_LOAD_VALIDATE_SQL = """
SELECT deal_id, date, utm_source, click_id, url, exported_at, h AS hostname,
       CASE WHEN h IS NULL THEN 'no_host' WHEN deal_id IS NULL THEN 'no_deal_id' END AS issue
FROM (SELECT *, """ + _HOST_SQL + """ AS h FROM crm)
"""

# Hits that parse, typed, as a DuckDB query.
HITS_LOAD_VALIDATE_SQL = """
SELECT viewId, try_strptime(date, '%Y%m%d')::DATE AS date, hostname, eventCategory, sourceMedium,
       eventAction, eventLabel, adwordsCustomerID, adwordsCampaignID, adwordsAdGroupID,
       adwordsCreativeID, TRY_CAST(totalEvents AS BIGINT) AS totalEvents, hit_ts, received_at
FROM hits
WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(totalEvents, '[0-9]+') AND TRY_CAST(totalEvents AS BIGINT) IS NOT NULL
"""

# Stored report rows that parse, typed, as a DuckDB query.
ANALYTICS_VALIDATE_SQL = """
SELECT d AS date, hostname, eventAction, eventLabel, adwordsCustomerID, adwordsCampaignID,
       adwordsAdGroupID, adwordsCreativeID, TRY_CAST(totalEvents AS BIGINT) AS totalEvents
FROM (SELECT *, coalesce(
        CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d') END,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END
      )::DATE AS d FROM google_analytics)
WHERE d IS NOT NULL AND regexp_full_match(totalEvents, '[0-9]+') AND TRY_CAST(totalEvents AS BIGINT) IS NOT NULL
"""
