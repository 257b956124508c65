"""Deal reports by hand-worked rows; summaries, archives and versions that are loaded again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crosstally.plans import alerts, deal_reports, outcomes, published, visitors, win_scores
from crosstally.sources.schemas import ALERT_RECIPIENTS, GOOGLE_ADS, GOOGLE_ANALYTICS_RAW, STATISTICS
from crosstally.streaming import archive
from crosstally.streaming.sources import stream_table
from tests.conftest import as_rows
from tests.test_kept_tables import DAY, crm, hit, paid

MARCH = dt.date(2025, 3, 1)
SITE = {"url": "https://a.example/x"}


def report(spark, *rows):
    """Report rows of (date, hostname, deal, campaign)."""
    return spark.createDataFrame([(d, h, deal, "order", "c", p, "g", "x", "1") for d, h, deal, p in rows], GOOGLE_ANALYTICS_RAW)


def test_breach_is_broken_down_by_step(spark):
    """Five deals: no click, unknown to analytics, seen on another site, on another day, and in full; one repeats."""
    records = crm(spark, paid("1", "0", **SITE), paid("2", "b", **SITE), paid("3", "c", **SITE), paid("4", "d", **SITE), paid("5", "e", **SITE),
                  paid("5", None, **SITE), paid(None, "f", **SITE), paid("6", "g", url="https://b.example/"))
    seen = report(spark, ("20250301", "a.example", "1", "p"), ("20250301", "b.example", "3", "p"), ("20250302", "a.example", "4", "p"),
                  ("2025-03-01", "a.example", "5", "p"), ("2025-03-01", "a.example", "5", "p"), ("?", "a.example", "9", "q"))
    ads = spark.createDataFrame([(MARCH, "c", "p", "g", 1.0)], GOOGLE_ADS)
    found = {r.hostname: tuple(r[2:]) for r in outcomes.breach_breakdown(records, seen, ads).collect()}
    assert found == {"a.example": (6, 5, 4, 3, 2, 1, 1.0), "b.example": (1, 1, 1, 0, 0, 0, 0.0)}


def test_deal_of_two_campaigns_counts_in_both(spark):
    seen = report(spark, ("20250331", "h", "1", "p"), ("20250401", "h", "1", "p"), ("20250402", "h", "1", "q"), ("20250402", None, "2", "q"), ("x", "h", "3", "q"),
                  ("20250401", "h", "1", "(not set)"))
    ads = spark.createDataFrame([(MARCH, "c", "p", "g", None), (MARCH, "c", "p", "h", 1.5), (MARCH, "c", "p", "h", 1.5)], GOOGLE_ADS)
    records = crm(spark, {"deal_id": "1", "current_stage": "WON"}, {"deal_id": "9"})
    assert as_rows(outcomes.campaign_outcomes(ads, seen, records).collect()) == [
        ("c", "p", MARCH, 3.0, 1, 1, 1, 0), ("c", "q", dt.date(2025, 4, 1), 0.0, 2, 1, 1, 0)]


def test_customers_join_through_chains(spark):
    day = lambda d: {"date": dt.date(2025, 3, d)}
    records = crm(spark, {"deal_id": "9", "google_client_id": "v"} | day(1), {"deal_id": "10", "google_client_id": "v", "click_id": "k"} | day(3),
                  {"deal_id": "10", "click_id": "v"} | day(2), {"deal_id": "11", "click_id": "k", "google_client_id": ""} | day(2), {"deal_id": "12", "google_client_id": ""} | day(1),
                  {"deal_id": "13", "click_id": "0"} | day(1), {"deal_id": None, "google_client_id": "v", "click_id": "z"}, {"deal_id": "14", "click_id": "z"} | day(1))
    got = {r.deal_id: (r.date.day, r.customer_id, r.customer_deals, r.deal_no) for r in deal_reports.repeat_customers(records).collect()}
    assert got == {"9": (1, "10", 3, 1), "10": (2, "10", 3, 2), "11": (2, "10", 3, 3), "12": (1, "12", 1, 1), "13": (1, "13", 1, 1), "14": (1, "14", 1, 1)}


def test_visitor_summaries(spark, tmp_path):
    """9000 visitors over 9 days, 1000 new ones and 1000 of the day before each day; loaded in two parts, then again."""
    rows = spark.range(18_000).select(F.date_add(F.lit(MARCH), (F.col("id") / 2000).cast("int")).alias("date"), F.lit("a.example/x").alias("url"),
                                      (F.floor(F.col("id") / 2000) * 1000 + F.col("id") % 2000).cast("string").alias("google_client_id"))
    rows = rows.unionByName(spark.createDataFrame([(MARCH, "b.example", "1"), (MARCH, "b.example", None), (MARCH, None, "2")], "date date, url string, google_client_id string"))
    table = visitors.summary_table(spark, f"{tmp_path}/summaries")
    late = F.col("google_client_id") % 3 == 0
    visitors.merge_visits(rows.where(late), table)
    visitors.merge_visits(rows.where(~late), table)
    version = table.version()
    visitors.merge_visits(rows, table)
    assert table.version() == version and table.read().agg(F.max(F.octet_length("visitors"))).first()[0] < 20_000
    for r in visitors.active_visitors(table.read()).collect():
        n = (r.date - MARCH).days
        want = (1,) * 4 if r.hostname == "b.example" else (2000, min(n + 2, 8) * 1000, (n + 2) * 1000, (n + 2) * 1000)
        assert all(abs(got - exact) <= 0.05 * exact for got, exact in zip(r[2:], want))


def test_hits_are_archived_once(spark, tmp_path):
    """Six deliveries, then all of them again after the stream lost its checkpoint."""
    hits = [hit("v", day, str(k)) for k in range(6) for day in ("20250301", "20250302", "2025", "20250301")]
    table = archive.archive_table(spark, f"{tmp_path}/hits")
    for k in range(6):
        rows = spark.createDataFrame(hits[4 * k:4 * k + 4], archive.ARCHIVE.fieldNames()[:-1])
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
    for checkpoint in ("first", "second"):
        stream = stream_table(spark, f"{tmp_path}/landed", "hits", files="*.parquet", max_files_per_trigger=1)
        archive.archive_hits(stream, table, f"{tmp_path}/{checkpoint}", merge_every=4)
        days = sorted((str(r.date), r.hits, r.files) for r in archive.archived_days(table).collect())
        assert days == [("2025-03-01", 12, 1), ("2025-03-02", 6, 1), ("None", 6, 1)]
    assert as_rows(table.read().drop("day").collect()) == as_rows(hits)


def test_statistics_are_published_once_per_month(spark, tmp_path):
    at = lambda month, day=1: {"exported_at": dt.datetime(2025, month, day)}
    records = crm(spark, paid("1", "a", **SITE) | at(3, 31), paid("2", None, **SITE) | at(5), paid("3", "c", utm_source="mail") | at(4))
    nothing = report(spark).limit(0), spark.createDataFrame([], GOOGLE_ADS)
    table = published.published_table(spark, f"{tmp_path}/statistics")
    want = [(4, 1, None), (5, 1, None), (6, 2, 1)]
    for _ in range(2):
        rows = published.publish_months(records, *nothing, table).collect()
        assert sorted((r.version.month, r.crm_deals, r.deals_without_gclid) for r in rows) == want
    assert [r.crm_deals for r in published.latest(table).collect()] == [2]


def test_only_changes_are_told(spark, tmp_path):
    stats = lambda *rows: spark.createDataFrame([(h, MARCH, 5, 5, 5.0, "0.0%", gap, None) for h, gap in rows], STATISTICS)
    before, now = stats(("a", "50.0%"), ("b", "40.0%"), ("c", "0.0%"), ("d", "99.0%")), stats(("a", "0.0%"), ("b", "60.0%"), ("c", "-20.0%"), ("e", "30.0%"))
    changes = alerts.digest_changes(before, now)
    assert sorted((r.hostname, r.change, r.gap_before, r.gap_now) for r in changes.collect()) == [
        ("a", "resolved", "50.0%", "0.0%"), ("c", "new", "0.0%", "-20.0%"), ("d", "resolved", "99.0%", None), ("e", "new", None, "30.0%")]
    people = spark.createDataFrame([("discrepancy", "a@shop.example", True), ("discrepancy", "b@shop.example", False), ("volume", "c@shop.example", True)], ALERT_RECIPIENTS)
    for _ in range(2):
        messages = alerts.change_messages(changes, people, "2025-03-02")
        stored = alerts.write_outbox(spark, messages, f"{tmp_path}/outbox", "2025-03-02", (alerts.CHANGES_RULE,)).collect()
        assert [(r.recipient, r.body.count("\n")) for r in stored] == [("a@shop.example", 4)]
    assert alerts.change_messages(alerts.digest_changes(now, now), people, "2025-03-02").isEmpty()


def test_win_scores_follow_traits(spark):
    """Deals from calls are mostly won, those from forms mostly lost."""
    records = [paid(str(k), "a", source="call" if k % 2 else "form", current_stage="OPEN" if k % 7 == 0 else "WON" if (k % 2) ^ (k % 9 == 0) else "LOSE", **SITE)
               for k in range(1000, 1400)]
    scores = {r.deal_id: r for r in win_scores.win_scores(crm(spark, *records)).collect()}
    assert scores.keys() == {str(k) for k in range(1000, 1400) if k % 10 == 0 or k % 7 == 0}
    assert all((r.score > 0.5) == (int(d) % 2 == 1) for d, r in scores.items())
    assert [r.score for r in win_scores.win_scores(crm(spark, paid("1", "a"))).collect()] == [None]
    assert DAY.date() == MARCH
