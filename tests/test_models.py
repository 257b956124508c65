"""Approximate and fitted jobs checked against exact, brute-force answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crosstally.functions import sql
from crosstally.plans import ads_reports, crm_reports, models, reconcile
from crosstally.sources.tables import Inputs
from tests.conftest import duck


def within(estimate: float, exact: float) -> bool:
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_distinct_visitors_estimates_are_within_bounds(spark, odd_dir):
    got = crm_reports.distinct_visitors_approx(Inputs(spark, odd_dir).crm).toPandas()
    exact = duck(odd_dir).execute(
        "SELECT hostname, date_trunc('month', date)::DATE AS month, count(DISTINCT google_client_id) AS n "
        "FROM " + sql.HOSTED_CRM + " WHERE google_client_id IS NOT NULL AND hostname IS NOT NULL "
        "GROUP BY ALL").df()
    for frame in (got, exact):
        frame["month"] = pd.to_datetime(frame["month"])
    both = exact.merge(got, on=["hostname", "month"], how="outer")
    assert len(both) == len(exact) and all(within(e, x) for e, x in zip(both.visitors, both.n))


def test_distinct_hit_deals_estimates_are_within_bounds(spark, small_dir):
    got = ads_reports.distinct_hit_deals_approx(Inputs(spark, small_dir).hits).toPandas()
    exact = duck(small_dir).execute(
        "SELECT hostname, strptime(date, '%Y%m%d')::DATE AS date, count(DISTINCT eventAction) AS n FROM hits "
        "WHERE eventCategory = 'Bitrix_conversions' AND hostname IS NOT NULL GROUP BY ALL").df()
    for frame in (got, exact):
        frame["date"] = pd.to_datetime(frame["date"])
    both = exact.merge(got, on=["hostname", "date"], how="outer")
    assert len(both) == len(exact) and all(within(e, x) for e, x in zip(both.deals, both.n))


def test_lag_quantiles_have_ranks_near_the_target(spark, odd_dir):
    got = crm_reports.lag_quantiles_approx(Inputs(spark, odd_dir).crm).toPandas().set_index("hostname")
    lags = duck(odd_dir).execute("SELECT hostname, date - lead_date AS lag FROM " + sql.HOSTED_CRM +
                                 " WHERE lead_date IS NOT NULL AND hostname IS NOT NULL").df()
    for host, group in lags.groupby("hostname"):
        values = np.sort(group.lag.values)
        n = len(values)
        assert got.loc[host, "rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[host, col]
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo <= hi, "a percentile must be a value of the data"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_forecast_matches_least_squares_by_brute_force(spark, small_dir):
    crm = Inputs(spark, small_dir).crm
    as_of = reconcile.default_as_of(crm)
    got = models.volume_forecast(spark, crm, as_of).toPandas().set_index("hostname")
    counts = crm_reports.paid_host_day_counts(crm).toPandas()
    first, target = counts.date.min(), as_of - dt.timedelta(days=1)
    for host, g in counts.groupby("hostname"):
        train = g[g.date < target]
        t = np.array([(d - first).days for d in train.date], dtype=float)
        dow = np.array([d.weekday() for d in train.date])
        x = np.column_stack([np.ones(len(t)), t] + [(dow == k).astype(float) for k in range(1, 7)])
        beta, _, rank, _ = np.linalg.lstsq(x, train.rows.values.astype(float), rcond=None)
        x0 = np.array([1.0, (target - first).days] + [float(target.weekday() == k) for k in range(1, 7)])
        expected = x0 @ beta if rank == 8 and len(train) >= 28 else None
        predicted = got.loc[host, "predicted"]
        if expected is None:
            assert pd.isna(predicted)
        else:
            assert abs(predicted - expected) < 1e-6 * max(1.0, abs(expected))


def test_forecast_counts_silent_days_as_zero(spark):
    # Made-up export from Monday 6 January on: two records each Monday for six weeks, one on every Tuesday, none on other days.
    monday = dt.date(2025, 1, 6)
    days = [monday + dt.timedelta(weeks=k, days=d) for k in range(6) for d in (0, 0, 1)] + [None]
    crm = spark.createDataFrame([("adwords", "https://a.example/x", d) for d in days] + [("adwords", "https://b.example/", None)],
                                "utm_source string, url string, date date")
    def forecast(target):
        return {r.hostname: r for r in models.volume_forecast(spark, crm, target + dt.timedelta(days=1)).collect()}

    last = monday + dt.timedelta(weeks=5)
    got = forecast(last)
    assert got["a.example"].predicted == pytest.approx(2) and got["a.example"].actual == 2 and not got["a.example"].alert
    assert (got["b.example"].predicted, got["b.example"].actual, got["b.example"].alert) == (0, 0, False)
    assert forecast(last + dt.timedelta(days=2))["a.example"].predicted == pytest.approx(0, abs=1e-9)
    later = forecast(last + dt.timedelta(weeks=1))["a.example"]
    assert later.predicted == pytest.approx(2) and later.actual == 0 and later.alert
    assert forecast(monday + dt.timedelta(days=27))["a.example"].predicted is None


def test_gap_anomaly_flags_a_break_from_a_steady_pattern(spark):
    # Made-up statistics: a site whose ads run steadily at half the CRM deals, then one day far off
    # and later two days in a row far off (a lasting fault).
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = [("steady.example", d, 10, 5.0 + (i % 3) * 0.5) for i, d in enumerate(days)]
    rows[20] = ("steady.example", days[20], 10, 60.0)
    rows[25] = ("steady.example", days[25], 10, 60.0)
    rows[26] = ("steady.example", days[26], 10, 60.0)
    stats = spark.createDataFrame(rows, "hostname string, date date, crm_deals long, ads_deals double")
    scored = models.gap_anomalies(stats)
    assert sorted(r.date for r in scored.where("anomaly").collect()) == [days[20], days[25], days[26]]
    assert [r.date for r in scored.where("incident").collect()] == [days[26]]


def test_gap_anomaly_scores_a_site_whose_gaps_are_mostly_equal(spark):
    # Made up: 28 equal days and two days without ads.
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = [("even.example", d, 10, 0.0 if i in (11, 20) else 10.0) for i, d in enumerate(days)]
    stats = spark.createDataFrame(rows, "hostname string, date date, crm_deals long, ads_deals double")
    assert sorted(r.date for r in models.gap_anomalies(stats).where("anomaly").collect()) == [days[11], days[20]]


def test_attribution_follows_deals_and_says_whether_it_converged(spark, small_dir):
    # Made up: an ad group leads to two sites, of which only one has deals; another leads to that site alone.
    t, day = Inputs(spark, small_dir), dt.date(2025, 1, 1)
    crm = spark.createDataFrame([(str(i), day, "adwords", "https://busy.example/") for i in range(4)],
                                "deal_id string, date date, utm_source string, url string").withColumn("click_id", F.lit("c"))
    ga = spark.createDataFrame([("20250101", h, "1", "2", g, "1") for h, g in [("busy.example", "3"), ("idle.example", "3"), ("busy.example", "4")]],
                               "date string, hostname string, adwordsCustomerID string, adwordsCampaignID string, adwordsAdGroupID string, totalEvents string")
    ads = spark.createDataFrame([(day, "1", "2", "3", 6.0), (day, "1", "2", "4", 2.0)], t.google_ads.schema)
    found = {r.hostname: r for r in models.em_attribution(spark, crm, ga, ads).collect()}
    assert found["busy.example"].em_conversions == 8 and found["idle.example"].em_conversions == 0
    assert found["busy.example"].converged
    assert not models.em_attribution(spark, crm, ga, ads, max_rounds=1).first().converged


def test_heavy_ad_groups_are_complete(spark, small_dir):
    got = ads_reports.heavy_ad_keys(Inputs(spark, small_dir).hits)
    assert got.where(F.col("share") < 0.01).count() == 0
    exact = duck(small_dir).execute(ads_reports.HEAVY_AD_KEYS_APPROX_SQL).fetchall()
    assert got.count() == len(exact)
