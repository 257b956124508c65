"""Tables that jobs keep up to date: stops, reruns, and exports that arrive in any order."""

from __future__ import annotations

import datetime as dt

import pytest

from crosstally.plans import deal_history, ingest, repair, uploads, warehouse
from crosstally.sinks.versions import VersionedTable
from crosstally.sources.schemas import ANALYTICS_REPORT, CRM, GOOGLE_ADS, GOOGLE_ANALYTICS_RAW, HITS
from tests.conftest import as_rows

DAY = dt.datetime(2025, 3, 1)


class Stop(Exception):
    """Stands for a process that ends between two writes."""


def crm(spark, *records):
    """CRM records from dicts; what is not given is NULL."""
    base = {"date": DAY.date(), "current_stage": "NEW", "exported_at": DAY}
    return spark.createDataFrame([tuple((base | r).get(c) for c in CRM.fieldNames()) for r in records], CRM)


def seen(deal, stage, days):
    return {"deal_id": deal, "current_stage": stage, "exported_at": DAY + dt.timedelta(days=days)}


def test_stage_history_in_any_order(spark, tmp_path):
    exports = [crm(spark, seen("1", "NEW", 0), seen("2", "NEW", 0), seen(None, "NEW", 0)),
               crm(spark, seen("1", "CALL", 2), seen("1", "ASK", 2), seen("2", "NEW", 2)),
               crm(spark, seen("1", "NEW", 3), seen("1", "CALL", 2.5))]
    at = lambda days: DAY + dt.timedelta(days=days)
    want = [("1", "CALL", at(2), at(3)), ("1", "NEW", at(0), at(2)), ("1", "NEW", at(3), None), ("2", "NEW", at(0), None)]
    for name, order in (("forward", exports), ("backward", exports[::-1])):
        history = deal_history.history_table(spark, f"{tmp_path}/{name}")
        for export in order:
            periods = deal_history.merge_stages(export, history)
        assert as_rows(periods.collect()) == as_rows(want)
    version = history.version()
    assert as_rows(deal_history.merge_stages(exports[1], history).collect()) == as_rows(want)
    assert history.version() == version
    assert as_rows(deal_history.stages_at(periods, at(2.2)).collect()) == [("1", "CALL"), ("2", "NEW")]


def paid(deal, click, hours=0, **more):
    return {"deal_id": deal, "click_id": click, "utm_source": "adwords", "exported_at": DAY + dt.timedelta(hours=hours)} | more


def test_each_deal_is_handed_over_once(spark, tmp_path, monkeypatch):
    """The second run stops before its first or second write; a run after it, with new deals, takes up what was left."""
    first = [paid("1", "b", 1), paid("1", "c", 0), paid("1", "a", 1), paid("2", "a"), paid("3", "x"), paid("3", None, conversion_sent=True, utm_source="mail"),
             paid("4", "0"), paid("5", "e", utm_source="AdWords"), paid(None, "f")]
    publish = VersionedTable._publish
    for stop_at in (1, 2):
        tables = uploads.upload_tables(spark, f"{tmp_path}/{stop_at}")
        assert as_rows(uploads.hand_over(crm(spark, *first), *tables).collect()) == [("1", "c", DAY.date()), ("2", "a", DAY.date())]
        writes = []

        def stopping(self, *args):
            writes.append(1)
            if len(writes) == stop_at:
                raise Stop
            publish(self, *args)

        more = [*first, paid("6", "g")]
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_publish", stopping)
            with pytest.raises(Stop):
                uploads.hand_over(crm(spark, *more), *tables)
        uploads.hand_over(crm(spark, *more, paid("7", "h")), *tables)
        assert uploads.hand_over(crm(spark, *more), *tables).isEmpty()
        for table in tables:
            assert sorted(r.deal_id for r in table.read().collect()) == ["1", "2", "6", "7"]


def hit(view, day, action, events="1", category="Bitrix_conversions"):
    values = {"viewId": view, "date": day, "hostname": "a.example", "eventCategory": category, "sourceMedium": "google / cpc", "eventAction": action,
              "totalEvents": events}
    return tuple(values.get(c, "x" if c not in ("hit_ts", "received_at") else DAY) for c in HITS.fieldNames())


def test_report_repair_replaces_only_wrong_days(spark, tmp_path, monkeypatch):
    hits = spark.createDataFrame([
        *(hit("v", f"2025030{d}", str(k)) for d in (1, 2, 3, 4) for k in range(2)), hit("v", "20250304", "bad", "?", "other"), hit("w", "20250303", "bad", "?")], HITS)
    views = spark.createDataFrame([("v",)], "viewId string")
    right = ingest.backfill_report(hits.where("date <> '20250304'"), views).collect()
    of = lambda d: [r for r in right if r.date.day == d]
    gone = [r.asDict() | {"date": dt.date(2025, 3, 5)} for r in of(1)]
    stored = [*of(1), *of(2), *of(2), *of(2)[:1], *of(3)[:1], *([r[c] for c in ANALYTICS_REPORT.fieldNames()] for r in gone)]
    report = repair.report_table(spark, f"{tmp_path}/report")
    report.replace(spark.createDataFrame([tuple(r) for r in stored], ANALYTICS_REPORT))
    want = [(1, 2, 2, 0, 0, "kept"), (2, 5, 2, 0, 3, "replaced"), (3, 1, 2, 1, 0, "replaced"), (5, 2, 0, 0, 2, "held")]
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", lambda *args: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            repair.repair_report(report, hits, views)
    found = repair.repair_report(report, hits, views).collect()
    assert [(r.date.day, *r[1:]) for r in sorted(found)] == want
    version = report.version()
    again = {r.date.day: r.action for r in repair.repair_report(report, hits, views).collect()}
    assert again == {1: "kept", 2: "kept", 3: "kept", 5: "held"} and report.version() == version
    assert as_rows(report.read().where("date <> '2025-03-05'").collect()) == as_rows(right)


def test_refresh_of_named_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE refreshed LOCATION '{tmp_path}/refreshed'")
    report = spark.createDataFrame([("20250301", "a.example", *"abcdef", "2"), ("?", None, *"abcdef", "1")], GOOGLE_ANALYTICS_RAW)
    exports = {"crm": crm(spark, paid("1", "a", url="https://a.example/x"), paid("1", "a", url="https://a.example/x"), paid("2", "b", date=None)),
               "google_ads": spark.createDataFrame([], GOOGLE_ADS), "google_analytics": report, "views": spark.createDataFrame([("v",), ("v",)], "viewId string")}
    day = DAY.date()
    want = [("crm", day, 2), ("crm", None, 1), ("google_analytics", day, 1), ("google_analytics", None, 1), ("statistics", day, 1), ("views", None, 2)]
    for _ in range(2):
        warehouse.refresh(spark, exports, "refreshed", "2025-03-02")
        assert as_rows(warehouse.rows_per_day(spark, "refreshed").collect()) == as_rows(want)
    before = spark.table("refreshed.statistics").collect()
    with pytest.raises(Exception, match="not an integer"):
        warehouse.refresh(spark, exports | {"google_analytics": report.withColumn("totalEvents", report.hostname)}, "refreshed", "2025-03-02")
    assert spark.table("refreshed.statistics").collect() == before
    spark.sql("DROP DATABASE refreshed CASCADE")


def test_general_report_counts_listed_views(spark):
    """View v is listed twice: that doubles its sums and hits, but not the number of different actions."""
    hits = spark.createDataFrame([hit("v", "20250301", "1", "2"), hit("v", "20250301", "1"), hit("w", "20250301", "1", "5"), hit("w", "20250301", "2"),
                                  hit("u", "20250301", "3"), hit("w", "20250302", "1", "?"), hit("w", "20250302", "1"), hit("v", "20250399", "1")], HITS)
    views = spark.createDataFrame([("v",), ("v",), ("w",), (None,)], "viewId string")
    report = lambda **more: ingest.conversion_report(hits, views, dimensions="date", **more)
    whole = report(metrics=["totalEvents", "hits", "actions", "hits"])
    assert whole.columns == ["date", "totalEvents", "hits", "actions"] and as_rows(whole.collect()) == [(DAY.date(), 12, 6, 2)]
    assert as_rows(report(metrics="actions").collect()) == [(DAY.date(), 2)]
    per_view = report(metrics=["actions", "totalEvents"], keep_view=True)
    assert as_rows(per_view.collect()) == [("v", DAY.date(), 1, 3), ("v", DAY.date(), 1, 3), ("w", DAY.date(), 2, 6)]
