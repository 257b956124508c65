"""Jobs on days without data, after a stop, and on shared tables."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from crosstally import steps
from crosstally.operators import analytics
from crosstally.plans import alerts, crm_reports, daily, deals, ingest, models, reconcile
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import ALERT_RECIPIENTS, STATISTICS
from crosstally.sources.tables import Inputs
from crosstally.streaming.sources import group_key


def test_records_of_one_millisecond_have_different_keys(spark):
    rows = spark.sql("SELECT timestamp_micros(1000) AS t UNION ALL SELECT timestamp_micros(1111)")
    assert rows.select(group_key(["t"])).distinct().count() == 2


def test_a_day_without_hits_is_empty_for_every_view(spark, small_dir):
    t = Inputs(spark, small_dir)
    status = ingest.view_status(t.hits.limit(0), t.report_views, dt.date(2025, 5, 9)).collect()
    assert len(status) == t.report_views.distinct().count() and {r.status for r in status} == {"empty"}


def test_hits_of_impossible_days_are_left_out(spark, small_dir):
    t = Inputs(spark, small_dir)
    hits = t.hits.where("totalEvents rlike '^[0-9]+$'").withColumn("date", F.lit("20250231"))
    assert ingest.conversion_report(hits, t.report_views).count() == 0


def test_report_takes_one_name_or_several(spark, small_dir):
    t = Inputs(spark, small_dir)
    one = ingest.conversion_report(t.hits, t.report_views, dimensions="hostname", metrics="totalEvents")
    assert one.columns == ["hostname", "totalEvents"]
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(
        map(tuple, ingest.conversion_report(t.hits, t.report_views, dimensions=["hostname"], metrics=["totalEvents"]).collect()), key=repr)


def test_forecast_has_every_site_after_a_full_outage(spark, small_dir):
    crm = Inputs(spark, small_dir).crm
    last = crm.agg(F.max("date")).first()[0]
    usual = models.volume_forecast(spark, crm, last + dt.timedelta(days=1)).count()
    silent = models.volume_forecast(spark, crm, last + dt.timedelta(days=2)).collect()
    assert len(silent) == usual > 0 and {r.actual for r in silent} == {0}


def test_deal_merge_counts_each_record_once(spark, small_dir, tmp_path):
    crm = Inputs(spark, small_dir).crm.where("exported_at is not null")
    cut = crm.select(F.percentile_approx("exported_at", 0.5)).first()[0]
    table = f"{tmp_path}/deals"
    deals.merge_export(spark, crm.where(F.col("exported_at") <= F.lit(cut)), table)
    merged = deals.merge_export(spark, crm, table)
    assert merged.agg(F.sum("records")).first()[0] == crm.where("deal_id is not null").count()


def test_alerts_share_an_outbox(spark, tmp_path):
    columns = "as_of date, rule string, recipient string, subject string, body string"
    for rule in ("discrepancy", "volume", "volume"):
        message = spark.createDataFrame([(dt.date(2025, 5, 1), rule, "a@b.example", "s", "text")], columns)
        stored = alerts.write_outbox(spark, message, f"{tmp_path}/outbox")
    assert sorted(r.rule for r in stored.collect()) == ["discrepancy", "volume"]


def test_large_days_get_several_files_and_small_ones_one(spark, tmp_path):
    rows = spark.range(200_000).select(F.when(F.col("id") < 9, "small").otherwise("large").alias("day"), F.uuid().alias("text"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        sink.replace_table(rows.repartition(8), f"{tmp_path}/table", ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = {day: len(glob.glob(f"{tmp_path}/table/day={day}/*.parquet")) for day in ("small", "large")}
    assert files["small"] == 1 and files["large"] > 1


def test_a_count_that_is_no_integer_stops_the_reconciliation(spark, small_dir):
    t = Inputs(spark, small_dir)
    # Made up: a report row without a site or a readable date, with a deliberately bad count.
    bad = t.google_analytics.limit(1).withColumns({"hostname": F.lit(None).cast("string"), "date": F.lit("?"), "totalEvents": F.lit("1.5")})
    report, as_of = t.google_analytics.unionByName(bad), dt.date(2025, 5, 1)
    for mode in reconcile.MODES:
        with pytest.raises(Exception, match="not an integer"):
            reconcile.reconcile(t.crm, report, t.google_ads, as_of, mode=mode).collect()


def test_a_half_written_report_is_seeded_again(spark, small_dir, tmp_path):
    t, wh = Inputs(spark, small_dir), daily.Warehouse(str(tmp_path))
    sink.replace_table(spark.range(1), wh.report_seed_begun)
    sink.replace_table(analytics.typed_report(t.google_analytics).limit(3), wh.google_analytics, ["date"])
    for _ in range(2):
        daily.seed_report(spark, t.google_analytics, wh)
        assert ingest.read_report(spark, wh.google_analytics).count() == t.google_analytics.count()


def test_tables_can_be_catalog_tables(spark):
    name = sink.TableName("crosstally_named")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = spark.sql("SELECT 1 AS n, 'a' AS day UNION ALL SELECT 2, 'b'")
    try:
        sink.replace_table(rows, name, ["day"])
        sink.append_rows(spark, rows.where("n = 1"), name, ["day"])
        sink.replace_partitions(spark, rows.where("n = 2").withColumn("n", F.lit(5)), name, ["day"])
        assert sorted(map(tuple, sink.read_table(spark, name, rows.schema).collect())) == [(1, "a"), (1, "a"), (5, "b")]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_an_input_without_a_column_is_refused(spark, small_dir, tmp_path):
    Inputs(spark, small_dir).crm.drop("click_id").write.parquet(f"{tmp_path}/crm.parquet")
    with pytest.raises(ValueError, match="click_id"):
        Inputs(spark, str(tmp_path)).crm


def test_site_volume_drops_are_found_on_silent_days_too(spark):
    # Made up: a busy site falls silent, recovers, then halves; a small site falls silent.
    counts = {("busy", 1): 30, ("busy", 3): 40, ("busy", 4): 20, ("small", 1): 5, ("steady", 4): 25}
    rows = [(dt.date(2025, 1, d), f"https://{h}.example/") for (h, d), n in counts.items() for _ in range(n)]
    found = crm_reports.site_volume_alert(spark.createDataFrame(rows, "date date, url string")).collect()
    assert sorted((r.date.day, r.rows, r.previous_rows, r.ratio) for r in found) == [(2, 0, 30, 0.0), (4, 20, 40, 50.0)]


def test_click_ids_of_several_deals(spark):
    # Made up: click c belongs to two deals, d repeats for one deal, and "0" is no click id.
    rows = [("c", "1", 3), ("c", "2", 1), ("c", None, 9), ("d", "3", 1), ("d", "3", 2), ("0", "4", 1), ("0", "5", 1)]
    crm = spark.createDataFrame([(c, d, dt.date(2025, 1, n)) for c, d, n in rows], "click_id string, deal_id string, date date")
    assert [tuple(r) for r in crm_reports.duplicate_click_ids(crm).collect()] == [("c", 2, dt.date(2025, 1, 1), dt.date(2025, 1, 9))]


def test_sorted_deal_counts_come_largest_first(spark, small_dir):
    rows = steps.sort_by_measure(spark, small_dir).collect()
    assert rows == sorted(rows, key=lambda r: (-r.crm_deals, r.hostname is not None, r.hostname or "", r.date)) and len(rows) > 9


def test_a_bad_hit_fails_its_view_for_the_day(spark, small_dir):
    t = Inputs(spark, small_dir)
    paid = t.hits.where("eventCategory = 'Bitrix_conversions' AND sourceMedium = 'google / cpc'").limit(1).withColumn("totalEvents", F.lit("2"))
    # Made up: the same hit in another category, with a deliberately bad count.
    bad = paid.withColumns({"eventCategory": F.lit("other"), "totalEvents": F.lit("1.5")})
    views = paid.select("viewId")
    assert [r.totalEvents for r in ingest.conversion_report(paid, views).collect()] == [2]
    assert ingest.conversion_report(paid.union(bad), views).isEmpty()


@pytest.mark.parametrize("named", [False, True])
def test_late_records_withdraw_a_volume_message(spark, tmp_path, named):
    """A day at half the volume alerts; once its late records have come, a rerun leaves no message, in a folder or a named table."""
    day = dt.date(2025, 3, 2)
    people = spark.createDataFrame([("volume", "a@shop.example", True), ("discrepancy", "b@shop.example", True)], ALERT_RECIPIENTS)
    digest = alerts.digest(spark.createDataFrame([], STATISTICS), day + dt.timedelta(days=1))
    outbox = sink.TableName("late_outbox") if named else f"{tmp_path}/outbox"
    for arrived, rules in ((5, {"volume", "discrepancy"}), (9, {"discrepancy"})):
        crm = spark.createDataFrame([(day - dt.timedelta(days=1),)] * 10 + [(day,)] * arrived, "date date")
        as_of = day + dt.timedelta(days=1)
        messages = alerts.outbox(digest, alerts.volume_check(crm, as_of), people, as_of)
        stored = alerts.write_outbox(spark, messages, outbox, as_of, alerts.RULES)
        assert {r.rule for r in stored.collect()} == rules
    if named:
        spark.sql("DROP TABLE late_outbox")
