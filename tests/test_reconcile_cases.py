"""Hand-worked reconciliation cases and boundary values of the expressions.

The small tables below are made up for the tests; the expected rows were
worked out by hand from the rules in the module docstrings.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crosstally.functions import expressions as X
from crosstally.plans import alerts, crm_reports, reconcile
from crosstally.sources.schemas import CRM, GOOGLE_ADS, GOOGLE_ANALYTICS_RAW
from crosstally.sources.tables import Inputs, conform
from tests.conftest import data_root

D = dt.date


def crm_rows(spark):
    rows = [
        ("d1", D(2024, 3, 2), "adwords", "g1", "https://a.example.com/x"),
        ("d2", D(2024, 3, 2), "adwords", None, "https://a.example.com:8443/y?q=1"),
        ("d2", D(2024, 3, 2), "adwords", "", "a.example.com/z"),
        (None, D(2024, 3, 2), "adwords", None, "https://a.example.com/"),
        ("d3", D(2024, 3, 2), "adwords", "g3", "https://b.example.com/"),
        ("d4", D(2024, 3, 2), "organic", None, "https://b.example.com/"),
        ("d5", D(2024, 3, 2), "adwords", None, None),
        ("d6", D(2024, 3, 1), "adwords", "g6", "https://a.example.com/"),
        (None, D(2024, 3, 2), "adwords", "g7", "https://c.example.com/"),
    ]
    df = spark.createDataFrame(rows, "deal_id string, date date, utm_source string, click_id string, url string")
    return conform(df, CRM)


def ga_rows(spark):
    rows = [
        ("2024-03-02", "a.example.com", "1", "10", "100", "2"),
        ("20240301", "a.example.com", "1", "10", "100", "1"),
        ("2024-03-02", "b.example.com", "2", "20", "200", "1"),
        ("2024-03-02", "z.example.com", "9", "90", "900", "5"),
    ]
    df = spark.createDataFrame(rows, "date string, hostname string, adwordsCustomerID string, "
                                     "adwordsCampaignID string, adwordsAdGroupID string, totalEvents string")
    return conform(df, GOOGLE_ANALYTICS_RAW)


def ads_rows(spark):
    rows = [
        (D(2024, 3, 2), "1", "10", "100", 3.0),
        (D(2024, 3, 1), "1", "10", "100", 1.0),
        (D(2024, 3, 2), "2", "20", "200", 1.0),
        (D(2024, 3, 2), "22", "0", "200", 0.5),
        (D(2024, 3, 2), "7", "70", "700", 4.0),
    ]
    return conform(spark.createDataFrame(rows, "date date, external_customer_id string, campaign_id string, "
                                               "ad_group_id string, conversions double"), GOOGLE_ADS)


def run(spark, mode):
    stats = reconcile.reconcile(crm_rows(spark), ga_rows(spark), ads_rows(spark), D(2024, 3, 3), mode=mode)
    return sorted(tuple(r) for r in stats.collect())


def test_legacy_mode(spark):
    assert run(spark, "legacy") == [
        ("a.example.com", D(2024, 3, 1), 1, 1, 0.0, "0.0%", "100.0%", None),
        ("a.example.com", D(2024, 3, 2), 3, 2, 6.0, "33.3%", "-100.0%", 2),
        ("b.example.com", D(2024, 3, 2), 1, 1, 1.5, "0.0%", "-50.0%", None),
        ("c.example.com", D(2024, 3, 2), 0, 0, 0.0, None, None, None),
    ]


def test_corrected_mode(spark):
    assert run(spark, "corrected") == [
        ("a.example.com", D(2024, 3, 1), 1, 1, 1.0, "0.0%", "0.0%", None),
        ("a.example.com", D(2024, 3, 2), 3, 2, 3.0, "33.3%", "0.0%", 2),
        ("b.example.com", D(2024, 3, 2), 1, 1, 1.0, "0.0%", "0.0%", None),
        ("c.example.com", D(2024, 3, 2), 0, 0, 0.0, None, None, None),
    ]


def test_legacy_breaches_and_digest(spark):
    stats = reconcile.reconcile(crm_rows(spark), ga_rows(spark), ads_rows(spark), D(2024, 3, 3))
    breach = alerts.breaches(stats)
    assert sorted((r.hostname, r.date) for r in breach.collect()) == [
        ("a.example.com", D(2024, 3, 1)), ("a.example.com", D(2024, 3, 2)), ("b.example.com", D(2024, 3, 2))]
    digest = alerts.digest(breach, D(2024, 3, 3), max_rows=2).collect()
    assert len(digest) == 1
    row = digest[0]
    assert (row.breach_count, row.listed) == (3, 2)
    lines = row.body.split("\n")
    assert lines[0] == "Integration problems as of 2024-03-03"
    assert [ln.split(" | ")[:2] for ln in lines[2:]] == [
        ["a.example.com", "2024-03-01"], ["a.example.com", "2024-03-02"]]


def test_digest_without_breaches_is_one_row(spark):
    stats = reconcile.reconcile(crm_rows(spark), ga_rows(spark), ads_rows(spark), mode="corrected")
    row = alerts.digest(alerts.breaches(stats), D(2024, 3, 3)).collect()
    assert [(r.breach_count, r.listed) for r in row] == [(0, 0)]


def test_volume_check(spark):
    row = alerts.volume_check(crm_rows(spark), D(2024, 3, 3)).collect()[0]
    assert (row.metric, row.yesterday, row.today, row.diff, row.alert) == ("count_rows", 1, 8, 800.0, False)


def test_volume_check_with_empty_baseline_day(spark):
    row = alerts.volume_check(crm_rows(spark), D(2024, 3, 2)).collect()[0]
    assert (row.yesterday, row.today, row.diff, row.alert) == (0, 1, None, False)


def test_non_integer_event_count_stops_the_reconciliation(spark):
    bad = ga_rows(spark).withColumn("totalEvents", F.lit("1.5"))
    with pytest.raises(PySparkException):
        reconcile.reconcile(crm_rows(spark), bad, ads_rows(spark), D(2024, 3, 3)).collect()


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("url,host", [
    ("https://u:p@a.example.com:8443/y?q=1", "a.example.com"),
    ("a.example.com/z", "a.example.com"),
    ("//a.example.com", "a.example.com"),
    ("  WWW.Example.com ", "WWW.Example.com"),
    ("http://[::1]:80/x", "[::1]"),
    ("junk text?x", "junk text"),
    ("", None),
    (None, None),
])
def test_url_host(spark, url, host):
    assert one(spark, X.url_host, url, "string") == host


@pytest.mark.parametrize("x,base,gap", [(15, 16, 6.2), (10001, 10000, 0.0), (2, 0, None), (1, 3, 66.7)])
def test_gap_percent_rounds_halves_to_even(spark, x, base, gap):
    got = spark.createDataFrame([(x, base)], "x long, b long").select(
        X.gap_percent("x", "b").alias("g")).first().g
    assert got == gap


def test_gap_text_has_no_negative_zero(spark):
    got = spark.createDataFrame([(10001, 10000)], "x long, b long").select(
        X.format_percent(X.gap_percent("x", "b")).alias("t")).first().t
    assert got == "0.0%"


@pytest.mark.parametrize("x,base,ratio", [(1, 16, 6.3), (1749, 2500, 70.0), (1398, 2000, 69.9), (3, 0, None)])
def test_ratio_percent_rounds_halves_away_from_zero(spark, x, base, ratio):
    got = spark.createDataFrame([(x, base)], "x long, b long").select(
        X.ratio_percent("x", "b").alias("r")).first().r
    assert got == ratio


@pytest.mark.parametrize("text,crm,ads,breach", [
    ("10.0%", 5, 1.0, False), ("-10.0%", 5, 1.0, False), ("nan%", 0, 0.0, False), (None, 0, 0.0, False),
    ("10.1%", 5, 1.0, True), ("-10.1%", 5, 1.0, True), ("-inf%", 0, 2.0, True), (None, 0, 2.0, True),
])
def test_breach_band(spark, text, crm, ads, breach):
    df = spark.createDataFrame([(text, crm, ads)], "ads_vs_crm string, crm_deals long, ads_deals double")
    assert df.select(alerts.breach_flag(df).alias("b")).first().b is breach


@pytest.mark.parametrize("text,day", [("20240130", D(2024, 1, 30)), ("2024-01-30", D(2024, 1, 30)),
                                      ("20240230", None), ("2024/01/30", None), (None, None)])
def test_report_date(spark, text, day):
    assert one(spark, X.report_date, text, "string") == day


def test_outbox_on_a_day_the_volume_alert_fires(spark):
    t = Inputs(spark, os.path.join(data_root(), "sf0.01"))
    drop = crm_reports.daily_volume(t.crm).where("alert").orderBy("date").first()
    assert drop is not None
    as_of = drop.date + dt.timedelta(days=1)
    stats = reconcile.reconcile(t.crm, t.google_analytics, t.google_ads, as_of)
    volume = alerts.volume_check(t.crm, as_of)
    assert volume.first().diff == drop.ratio and volume.first().alert
    rows = alerts.outbox(alerts.digest(alerts.breaches(stats), as_of), volume, t.alert_recipients, as_of).collect()
    by_rule = {}
    for r in rows:
        by_rule.setdefault(r.rule, set()).add(r.recipient)
        assert r.subject == alerts.SUBJECT and r.as_of == as_of
    expected = {}
    for r in t.alert_recipients.where("active").collect():
        expected.setdefault(r.rule, set()).add(r.recipient.strip().lower())
    assert by_rule == expected
    volume_body = [r.body for r in rows if r.rule == "volume"][0]
    assert f"{drop.ratio:.1f}%" in volume_body
