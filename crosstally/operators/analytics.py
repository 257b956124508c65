"""Operators over the stored analytics conversion report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import ad_key, if_integer, report_date, strict_long

GA_TRIPLE = ["adwordsCustomerID", "adwordsCampaignID", "adwordsAdGroupID"]
ADS_TRIPLE = ["external_customer_id", "campaign_id", "ad_group_id"]


def typed_report(ga: DataFrame) -> DataFrame:
    """The report with a real date and integer event counts.

    Dates in either stored format are parsed; counts that are not integers
    stop the query, because a silently dropped count would skew every gap.
    Site and date depend on that check too, as joins filter out rows without
    them before their count is read.
    """
    date = report_date("date") if dict(ga.dtypes)["date"] == "string" else F.col("date")
    if dict(ga.dtypes)["totalEvents"] != "string":
        return ga.withColumns({"date": date, "totalEvents": F.col("totalEvents").cast("long")})
    return ga.withColumns({
        "date": if_integer("totalEvents", date, "totalEvents"),
        "hostname": if_integer("totalEvents", "hostname", "totalEvents"),
        "totalEvents": strict_long("totalEvents", "totalEvents"),
    })


def site_day_events(ga_typed: DataFrame) -> DataFrame:
    """Summed conversion events per site and day, repeated rows included."""
    return ga_typed.groupBy("hostname", "date").agg(F.sum("totalEvents").cast("long").alias("ga_deals"))


def key_host_rows(ga: DataFrame) -> DataFrame:
    """Report rows per glued ad key and host, over all dates.

    This is the right side of the legacy attribution join, pre-aggregated
    so each (key, host) appears once with its row count ``n``.
    """
    return (ga.select(ad_key(*GA_TRIPLE).alias("ad_key"), "hostname")
            .groupBy("ad_key", "hostname").agg(F.count(F.lit(1)).alias("n")))


def triple_hosts(ga: DataFrame) -> DataFrame:
    """The one host each ad group leads to.

    Per ad group (three ids, none NULL) the non-NULL hostname with the most
    report rows wins, ties going to the alphabetically smallest. Counting is a
    partial aggregate, so a hot ad group never lands whole on one task.
    """
    counts = (ga.where(F.col("hostname").isNotNull()
                       & F.col(GA_TRIPLE[0]).isNotNull()
                       & F.col(GA_TRIPLE[1]).isNotNull()
                       & F.col(GA_TRIPLE[2]).isNotNull())
              .groupBy(*GA_TRIPLE, "hostname").agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy(*GA_TRIPLE)
            .agg(F.min_by("hostname", F.struct(-F.col("n"), F.col("hostname"))).alias("hostname"))
            .withColumnsRenamed(dict(zip(GA_TRIPLE, ADS_TRIPLE))))
