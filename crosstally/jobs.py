"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads the Parquet inputs from ``data_dir`` with their
declared schemas, runs one job with its default parameters, writes what the
job writes into a fresh folder under the session's shared workspace
(``spark.checkpoint.dir``) and returns the job's result as a DataFrame.
The job logic itself lives in ``crosstally.plans`` and ``crosstally.operators``
and takes DataFrames, so it can run over catalog tables just as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.functions.expressions import CONVERSION_CATEGORY
from crosstally.plans import (
    ads_reports, alerts, crm_reports, daily, deal_history, deal_reports, deals, ingest, models, outcomes, published, repair, uploads,
    validate, visitors, warehouse, win_scores,
)
from crosstally.plans import statistics_reports as stat_reports
from crosstally.plans import reconcile as rec
from crosstally.plans.daily import Warehouse
from crosstally.session import materialize, run_folder, workspace
from crosstally.sinks import tables as sink
from crosstally.sources.schemas import STATISTICS, VIEW_STATUS
from crosstally.sources.tables import Inputs
from crosstally.streaming import crm_export, hits_report
from crosstally.streaming import statistics as stream_stats
from crosstally.streaming.sources import stream_table


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    workspace(spark)
    return Inputs(spark, data_dir)


def reconcile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild statistics as the long-standing daily job computes it."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    stats = rec.reconcile(crm, t.google_analytics, t.google_ads, rec.default_as_of(crm))
    return rec.write_statistics(spark, stats, run_folder(spark, "statistics") + "/statistics")


def reconcile_statistics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild statistics with corrected ad attribution, partitioned by date."""
    t = _inputs(spark, data_dir)
    stats = rec.reconcile(t.crm, t.google_analytics, t.google_ads, mode="corrected")
    return rec.write_statistics(spark, stats, run_folder(spark, "statistics") + "/statistics",
                                partition_by_date=True)


def discrepancy_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every statistics row outside the ads-versus-CRM band."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    stats = rec.reconcile(crm, t.google_analytics, t.google_ads, rec.default_as_of(crm))
    path = run_folder(spark, "breaches") + "/discrepancy_breaches"
    sink.replace_table(alerts.breaches(stats), path)
    return sink.read_table(spark, path, STATISTICS)


def discrepancy_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's digest of breaching site-days, sent to the discrepancy recipients."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    as_of = rec.default_as_of(crm)
    stats = rec.reconcile(crm, t.google_analytics, t.google_ads, as_of)
    breaches = materialize(alerts.breaches(stats), run_folder(spark, "breaches") + "/discrepancy_breaches")
    digest = alerts.digest(breaches, as_of).checkpoint()
    empty_volume = alerts.volume_check(crm, as_of).where(F.lit(False))
    alerts.write_outbox(spark, alerts.outbox(digest, empty_volume, t.alert_recipients, as_of),
                        run_folder(spark, "outbox") + "/outbox")
    return digest


def volume_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's CRM row count against the day before; message the volume recipients on a drop."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    as_of = rec.default_as_of(crm)
    volume = alerts.volume_check(crm, as_of).checkpoint()
    no_digest = alerts.digest(alerts.breaches(
        spark.createDataFrame([], STATISTICS)), as_of).where(F.lit(False))
    alerts.write_outbox(spark, alerts.outbox(no_digest, volume, t.alert_recipients, as_of),
                        run_folder(spark, "outbox") + "/outbox")
    return volume


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both alerts of the day as outbox messages, one per active recipient."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    as_of = rec.default_as_of(crm)
    stats = rec.reconcile(crm, t.google_analytics, t.google_ads, as_of)
    breaches = materialize(alerts.breaches(stats), run_folder(spark, "breaches") + "/discrepancy_breaches")
    messages = alerts.outbox(alerts.digest(breaches, as_of),
                             alerts.volume_check(crm, as_of), t.alert_recipients, as_of)
    return alerts.write_outbox(spark, messages, run_folder(spark, "outbox") + "/outbox", as_of, alerts.RULES)


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last hit day's conversion report to a stored report."""
    t = _inputs(spark, data_dir)
    hits, views = t.hits, t.report_views
    as_of = ingest.latest_hit_day(hits) + dt.timedelta(days=1)
    wh = Warehouse(run_folder(spark, "ingest"))
    rows = ingest.daily_report(hits, views, as_of)
    ingest.append_report(spark, rows, wh.google_analytics)
    day = as_of - dt.timedelta(days=1)
    ingest.write_status(spark, ingest.view_status(ingest.hits_in_days(hits, day, day), views, day), wh.view_status)
    return ingest.read_report(spark, wh.google_analytics)


def ingest_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the last hit day twice with day replacement; one copy remains."""
    t = _inputs(spark, data_dir)
    hits, views = t.hits, t.report_views
    as_of = ingest.latest_hit_day(hits) + dt.timedelta(days=1)
    wh = Warehouse(run_folder(spark, "ingest"))
    daily.ingest_day(spark, hits, views, as_of, wh)
    return daily.ingest_day(spark, hits, views, as_of, wh)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored conversion report for every hit day in one run."""
    t = _inputs(spark, data_dir)
    return daily.backfill(spark, t.hits, t.report_views, None, None,
                          Warehouse(run_folder(spark, "backfill")))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily pipeline for the day after the last CRM date, run twice."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    as_of = rec.default_as_of(crm)
    wh = Warehouse(run_folder(spark, "daily"))
    args = (crm, t.google_analytics, t.google_ads, t.hits, t.report_views, t.alert_recipients, as_of, wh)
    daily.run_day(spark, *args)
    return daily.run_day(spark, *args).select("as_of", "rule", "recipient", "subject")


def crm_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the CRM export, add hosts, split clean rows from quarantined ones."""
    wh = Warehouse(run_folder(spark, "crm-load"))
    return validate.load_crm(spark, _inputs(spark, data_dir).crm, wh.crm, wh.crm_quarantine)


def hits_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw hits and quarantine those that do not parse."""
    wh = Warehouse(run_folder(spark, "hits-load"))
    return validate.load_hits(spark, _inputs(spark, data_dir).hits, wh.hits, wh.hits_quarantine)


def analytics_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the stored analytics report and quarantine rows that do not parse."""
    wh = Warehouse(run_folder(spark, "report-load"))
    return validate.load_report(spark, _inputs(spark, data_dir).google_analytics,
                                wh.google_analytics, wh.google_analytics_quarantine)


def view_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered view and day: whether usable data arrived; written beside the report."""
    t = _inputs(spark, data_dir)
    wh = Warehouse(run_folder(spark, "view-status"))
    ingest.write_status(spark, ingest.view_status(t.hits, t.report_views), wh.view_status)
    return sink.read_table(spark, wh.view_status, VIEW_STATUS)


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion events by date, host and traffic source over all registered views."""
    t = _inputs(spark, data_dir)
    return ingest.conversion_report(
        t.hits, t.report_views, dimensions=["date", "hostname", "sourceMedium"],
        filters={"eventCategory": CONVERSION_CATEGORY})


def url_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct CRM landing-page URL with its host."""
    return crm_reports.url_hostnames(_inputs(spark, data_dir).crm)


def crm_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal date, how many CRM records landed late and how late."""
    return crm_reports.late_rows(_inputs(spark, data_dir).crm)


def deal_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid site-day, how repeated records inflate the deal count."""
    return crm_reports.deal_repeat_counts(_inputs(spark, data_dir).crm)


def duplicate_click_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click ids claimed by more than one deal."""
    return crm_reports.duplicate_click_ids(_inputs(spark, data_dir).crm)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CRM records per normalised channel with spelling variants."""
    return crm_reports.channel_mix(_inputs(spark, data_dir).crm)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of sales stage changes."""
    return crm_reports.stage_transitions(_inputs(spark, data_dir).crm)


def lead_to_deal_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lead-to-deal lag statistics per site."""
    return crm_reports.lead_to_deal_lag(_inputs(spark, data_dir).crm)


def lead_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lead-to-deal lag percentiles per site."""
    return crm_reports.lag_quantiles_approx(_inputs(spark, data_dir).crm)


def unsent_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid site-day, clicked deals never reported back to the ad platform."""
    return crm_reports.unsent_conversions(_inputs(spark, data_dir).crm)


def missing_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid site-day, the share of records lacking a click id."""
    return crm_reports.missing_click_share(_inputs(spark, data_dir).crm)


def crm_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM volume check over every day of history."""
    return crm_reports.daily_volume(_inputs(spark, data_dir).crm)


def site_volume_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days whose CRM records dropped below 70% of a busy previous day."""
    return crm_reports.site_volume_alert(_inputs(spark, data_dir).crm)


def dark_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose CRM records stopped arriving before the run date."""
    crm = _inputs(spark, data_dir).crm
    return crm_reports.dark_sites(crm, rec.default_as_of(crm))


def site_volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid CRM volume per site-day scored against the previous four weeks."""
    return crm_reports.volume_zscore(_inputs(spark, data_dir).crm)


def seasonal_baseline_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid CRM volume per site-day against its same-weekday baseline."""
    return crm_reports.seasonal_baseline(_inputs(spark, data_dir).crm)


def missed_paid_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day, paid deals the exact channel test misses."""
    return crm_reports.missed_paid_deals(_inputs(spark, data_dir).crm)


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct analytics visitors behind CRM records per site and month."""
    return crm_reports.distinct_visitors_approx(_inputs(spark, data_dir).crm)


def ads_host_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad row with the one site its ad group leads to."""
    t = _inputs(spark, data_dir)
    return ads_reports.ads_host_attribution(t.google_ads, t.google_analytics)


def ads_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the glued-key join multiplies conversions, per ad key."""
    t = _inputs(spark, data_dir)
    return ads_reports.join_fanout(t.google_ads, t.google_analytics)


def ad_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glued ad keys that stand for more than one ad group."""
    t = _inputs(spark, data_dir)
    return ads_reports.key_collisions(t.google_ads, t.google_analytics)


def unattributed_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, ad conversions no site can be tied to."""
    t = _inputs(spark, data_dir)
    return ads_reports.unattributed(t.google_ads, t.google_analytics)


def top_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ad groups with the most conversions each day."""
    return ads_reports.top_ad_groups(_inputs(spark, data_dir).google_ads)


def ads_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting ad-platform rows per day."""
    return ads_reports.ads_repeated_rows(_inputs(spark, data_dir).google_ads)


def campaign_site_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ad conversions per campaign and attributed site."""
    t = _inputs(spark, data_dir)
    return ads_reports.campaign_site_conversions(t.google_ads, t.google_analytics)


def fractional_ads_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad conversions split across sites in proportion to their analytics events."""
    t = _inputs(spark, data_dir)
    return ads_reports.fractional_attribution(t.google_ads, t.google_analytics)


def analytics_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the stored analytics report appended more than once."""
    return ads_reports.analytics_repeated_rows(_inputs(spark, data_dir).google_analytics)


def deal_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics conversions per site, day and deal type."""
    return ads_reports.deal_type_mix(_inputs(spark, data_dir).google_analytics)


def host_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site hosts spelled several ways across the three sources."""
    t = _inputs(spark, data_dir)
    return ads_reports.host_variants(t.crm, t.google_analytics, t.hits)


def view_host_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts per analytics view, with registry listings and silent views."""
    t = _inputs(spark, data_dir)
    return ads_reports.view_host_map(t.hits, t.report_views)


def hits_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many hits arrive late and how late."""
    return ads_reports.hits_late_arrivals(_inputs(spark, data_dir).hits)


def approx_distinct_hit_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct converting deals per site and day from raw hits."""
    return ads_reports.distinct_hit_deals_approx(_inputs(spark, data_dir).hits)


def heavy_ad_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad groups carrying at least one percent of paid-search hits."""
    return ads_reports.heavy_ad_keys(_inputs(spark, data_dir).hits)


def view_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered view, the last usable day and whether the view has gone quiet."""
    t = _inputs(spark, data_dir)
    return ads_reports.view_freshness(t.hits, t.report_views)


def ad_host_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an ad group's leading report host changed."""
    return ads_reports.ad_host_drift(_inputs(spark, data_dir).google_analytics)


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites linked through shared ad groups."""
    return ads_reports.site_clusters(spark, _inputs(spark, data_dir).google_analytics)


def reconcile_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected comparison over every site-day any source has."""
    t = _inputs(spark, data_dir)
    return stat_reports.full_outer(t.crm, t.google_analytics, t.google_ads)


def weekly_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per-site totals of the full corrected comparison."""
    t = _inputs(spark, data_dir)
    return stat_reports.weekly(stat_reports.full_outer(t.crm, t.google_analytics, t.google_ads))


def reconcile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected totals per site-day, per site and over all sites."""
    t = _inputs(spark, data_dir)
    return stat_reports.rollup(stat_reports.corrected(t.crm, t.google_analytics, t.google_ads))


def site_day_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days ranked by each source's deal count."""
    t = _inputs(spark, data_dir)
    return stat_reports.rankings(spark, stat_reports.corrected(t.crm, t.google_analytics, t.google_ads))


def discrepancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive breaching days per site."""
    t = _inputs(spark, data_dir)
    return stat_reports.breach_streaks(stat_reports.corrected(t.crm, t.google_analytics, t.google_ads))


def rolling_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing CRM and ads totals per site with their gap."""
    t = _inputs(spark, data_dir)
    return stat_reports.rolling_gap(stat_reports.corrected(t.crm, t.google_analytics, t.google_ads))


def site_day_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health row per site and day."""
    t = _inputs(spark, data_dir)
    return stat_reports.site_day_health(t.crm, t.google_analytics, t.google_ads)


def ads_crm_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, CRM deals per ad conversion."""
    t = _inputs(spark, data_dir)
    return stat_reports.calibration(stat_reports.corrected(t.crm, t.google_analytics, t.google_ads))


def deal_level_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid CRM deals matched to analytics conversions by deal number, per day."""
    t = _inputs(spark, data_dir)
    return stat_reports.deal_level_match(t.crm, t.google_analytics)


def unmatched_crm_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid deals with a click id that analytics never recorded."""
    t = _inputs(spark, data_dir)
    return stat_reports.unmatched_crm_deals(t.crm, t.google_analytics)


def feed_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume of every feed with its day-over-day ratio and alert."""
    t = _inputs(spark, data_dir)
    return stat_reports.feed_volumes(t.crm, t.google_ads, t.google_analytics, t.hits)


def crm_deal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CRM export into a current deal table, twice; the second merge changes nothing."""
    wh = Warehouse(run_folder(spark, "deals"))
    crm = _inputs(spark, data_dir).crm
    deals.merge_export(spark, crm, wh.deals)
    return deals.merge_export(spark, crm, wh.deals)


def reconcile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily statistics history for every CRM date, one partition per day."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    first, last = crm.agg(F.min("date"), F.max("date")).first()
    rows = stat_reports.backfill_statistics(crm, t.google_analytics, t.google_ads, first, last)
    path = run_folder(spark, "statistics-history") + "/statistics_history"
    sink.replace_partitions(spark, rows, path, ["date"])
    return sink.read_table(spark, path, STATISTICS)


def statistics_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days whose CRM deal count changed between the two default export cutoffs."""
    crm = _inputs(spark, data_dir).crm
    return stat_reports.restatements(crm, *stat_reports.default_cutoffs(crm))


def reconcile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected statistics built at the first cutoff, then merged up to the second, twice."""
    t = _inputs(spark, data_dir)
    crm = t.crm
    c1, c2 = stat_reports.default_cutoffs(crm)
    wh = Warehouse(run_folder(spark, "incremental"))
    args = (crm, t.google_analytics, t.google_ads, c1, c2, wh.statistics, wh.statistics_cutoff)
    stat_reports.incremental_update(spark, *args)
    return stat_reports.incremental_update(spark, *args)


def hits_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-view conversion report current from the hit stream."""
    t = _inputs(spark, data_dir)
    return hits_report.stream_report(spark, stream_table(spark, data_dir, "hits"), t.report_views,
                                     run_folder(spark, "hit-stream"))


def crm_stream_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time CRM records per day from the export stream."""
    _inputs(spark, data_dir)
    folder = run_folder(spark, "crm-volume-stream")
    return crm_export.daily_volume_stream(spark, stream_table(spark, data_dir, "crm"),
                                          f"{folder}/crm_daily_counts", f"{folder}/crm_closed_days",
                                          f"{folder}/checkpoints/crm_volume")


def crm_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct CRM record once to a clean table."""
    _inputs(spark, data_dir)
    folder = run_folder(spark, "crm-dedup-stream")
    return crm_export.dedup_export(spark, stream_table(spark, data_dir, "crm"), f"{folder}/crm_clean",
                                   f"{folder}/checkpoints/crm_dedup")


def volume_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the CRM volume alert as days close in the export stream."""
    t = _inputs(spark, data_dir)
    return crm_export.volume_alert_stream(spark, stream_table(spark, data_dir, "crm"), t.alert_recipients,
                                          run_folder(spark, "volume-alert-stream"))


def reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep corrected statistics current while all three feeds stream in."""
    _inputs(spark, data_dir)
    return stream_stats.stream_statistics(
        spark, stream_table(spark, data_dir, "crm"), stream_table(spark, data_dir, "google_analytics"),
        stream_table(spark, data_dir, "google_ads"), run_folder(spark, "statistics-stream"))


def crm_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's paid CRM volume for yesterday and flag a shortfall."""
    crm = _inputs(spark, data_dir).crm
    return models.volume_forecast(spark, crm, rec.default_as_of(crm))


def attribution_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad conversions allocated to sites by expectation-maximisation against CRM deals."""
    t = _inputs(spark, data_dir)
    return models.em_attribution(spark, t.crm, t.google_analytics, t.google_ads)


def gap_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days whose ads gap breaks from the site's own learned pattern."""
    t = _inputs(spark, data_dir)
    return models.gap_anomalies(stat_reports.corrected(t.crm, t.google_analytics, t.google_ads))


def deal_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CRM export into the stage history, twice; the second merge changes nothing."""
    crm = _inputs(spark, data_dir).crm
    history = deal_history.history_table(spark, run_folder(spark, "deal-history") + "/stages")
    deal_history.merge_stages(crm, history)
    return deal_history.merge_stages(crm, history)


def conversion_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the paid deals that are still to be reported over to the ad platform; a rerun hands over none."""
    crm = _inputs(spark, data_dir).crm
    tables = uploads.upload_tables(spark, run_folder(spark, "upload"))
    batch = uploads.hand_over(crm, *tables)
    uploads.hand_over(crm, *tables)
    return batch


def report_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored report with the hits and replace its wrong days; returns the comparison before."""
    t = _inputs(spark, data_dir)
    report = repair.report_table(spark, run_folder(spark, "repair") + "/google_analytics")
    report.replace(validate.report_checked(t.google_analytics).where(F.col("reason").isNull()))
    return repair.repair_report(report, t.hits, t.report_views)


def warehouse_refresh(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the exports into named tables and rebuild statistics there, twice; returns the rows per table and day.

    Without ``database`` a new one is made in this run's folder.
    """
    t = _inputs(spark, data_dir)
    if database is None:
        folder = run_folder(spark, "warehouse")
        database = folder.rsplit("/", 1)[1].replace("-", "_")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    exports = dict(zip(warehouse.SOURCES, (t.crm, t.google_ads, t.google_analytics, t.report_views)))
    for _ in range(2):
        warehouse.refresh(spark, exports, database, rec.default_as_of(t.crm))
    return warehouse.rows_per_day(spark, database)


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, hits and different actions of all registered views by event category."""
    t = _inputs(spark, data_dir)
    return ingest.conversion_report(t.hits, t.report_views, dimensions=["date", "eventCategory"],
                                    metrics=["totalEvents", "hits", "actions"], filters=F.lit(True))


def breach_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every breaching site-day, at which step its deals are lost."""
    t = _inputs(spark, data_dir)
    return outcomes.breach_breakdown(t.crm, t.google_analytics, t.google_ads)


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and month, credited conversions against deals tracked, found, won and lost."""
    t = _inputs(spark, data_dir)
    return outcomes.campaign_outcomes(t.google_ads, t.google_analytics, t.crm)


def statistics_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corrected statistics as known at each month's start; returns the rows of all versions."""
    t = _inputs(spark, data_dir)
    table = published.published_table(spark, run_folder(spark, "statistics-versions") + "/statistics")
    return published.publish_months(t.crm, t.google_analytics, t.google_ads, table)


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors per site over a day, a week, 30 days and the month so far, from stored daily summaries."""
    crm = _inputs(spark, data_dir).crm
    summaries = visitors.summary_table(spark, run_folder(spark, "visitors") + "/summaries")
    visitors.merge_visits(crm, summaries)
    return visitors.active_visitors(summaries.read())


def crm_recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deals that analytics recorded and the CRM export lacks."""
    t = _inputs(spark, data_dir)
    return materialize(deal_reports.recovery_list(t.hits, t.crm), run_folder(spark, "recovery") + "/crm_recovery_list")


def deal_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per deal number, with its CRM record and first conversion."""
    t = _inputs(spark, data_dir)
    return materialize(deal_reports.deal_journey(t.crm, t.hits), run_folder(spark, "journey") + "/deals")


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal with its customer and its place among the customer's deals."""
    return deal_reports.repeat_customers(_inputs(spark, data_dir).crm)


def late_deal_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day, deals so far and those expected once late records are in."""
    crm = _inputs(spark, data_dir).crm
    return deal_reports.late_deal_projection(crm, rec.default_as_of(crm))


def volume_drop_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each volume alert, the sites, channels, sources, properties and stages whose records are missing."""
    return deal_reports.volume_drop_drivers(_inputs(spark, data_dir).crm)


def digest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days that began or stopped breaching since the day before, and messages about them."""
    t = _inputs(spark, data_dir)
    as_of = rec.default_as_of(t.crm)
    before, now = (rec.as_known_on(t.crm, t.google_analytics, t.google_ads, day) for day in (as_of - dt.timedelta(days=1), as_of))
    folder = run_folder(spark, "digest-changes")
    changes = materialize(alerts.digest_changes(before, now), f"{folder}/changes")
    alerts.write_outbox(spark, alerts.change_messages(changes, t.alert_recipients, as_of), f"{folder}/outbox", as_of, (alerts.CHANGES_RULE,))
    return changes


def deal_win_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated chance of every open deal, and of held-out closed ones, to be won."""
    return win_scores.win_scores(_inputs(spark, data_dir).crm)
