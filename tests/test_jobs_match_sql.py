"""Every job with a stated result matches its DuckDB query over the same tables.

Each job's SQL sits beside its code and states what the job returns in
plain relational terms (often by brute force, such as expanding the
glued-key join row by row), so agreement checks the Spark plan's rewrites.
Both the small scale folder and the odd folder (NULLs, repeated rows and
repeated keys) are used.
"""

from __future__ import annotations

import pytest

from crosstally import jobs, steps
from crosstally.plans import (
    ads_reports, alerts, crm_reports, deal_history, deal_reports, deals, ingest, outcomes, reconcile, repair, statistics_reports, uploads,
    validate, warehouse,
)
from crosstally.streaming import crm_export, hits_report
from tests.conftest import TABLES, as_rows, duck

CASES = [
    ("reconcile", jobs.reconcile_statistics, reconcile.RECONCILE_SQL),
    ("reconcile_corrected", jobs.reconcile_statistics_corrected, reconcile.RECONCILE_CORRECTED_SQL),
    ("discrepancy_breaches", jobs.discrepancy_breaches, alerts.DISCREPANCY_BREACHES_SQL),
    ("discrepancy_alert", jobs.discrepancy_alert, alerts.DISCREPANCY_ALERT_SQL),
    ("volume_alert", jobs.volume_alert, alerts.VOLUME_ALERT_SQL),
    ("alert_outbox", jobs.alert_outbox, alerts.ALERT_OUTBOX_SQL),
    ("daily_ingest", jobs.daily_ingest, ingest.DAILY_INGEST_SQL),
    ("ingest_replace_days", jobs.ingest_replace_days, ingest.DAILY_INGEST_SQL),
    ("ingest_backfill", jobs.ingest_backfill, ingest.INGEST_BACKFILL_SQL),
    ("crm_load_validate", jobs.crm_load_validate, validate.CRM_LOAD_VALIDATE_SQL),
    ("hits_load_validate", jobs.hits_load_validate, validate.HITS_LOAD_VALIDATE_SQL),
    ("analytics_validate", jobs.analytics_validate, validate.ANALYTICS_VALIDATE_SQL),
    ("view_status", jobs.view_status, ingest.VIEW_STATUS_SQL),
    ("analytics_report", jobs.analytics_report, ingest.ANALYTICS_REPORT_SQL),
    ("url_hostname", jobs.url_hostnames, crm_reports.URL_HOSTNAME_SQL),
    ("crm_late_rows", jobs.crm_late_rows, crm_reports.CRM_LATE_ROWS_SQL),
    ("deal_repeat_counts", jobs.deal_repeat_counts, crm_reports.DEAL_REPEAT_COUNTS_SQL),
    ("duplicate_click_ids", jobs.duplicate_click_ids, crm_reports.DUPLICATE_CLICK_IDS_SQL),
    ("channel_mix", jobs.channel_mix, crm_reports.CHANNEL_MIX_SQL),
    ("stage_transitions", jobs.stage_transitions, crm_reports.STAGE_TRANSITIONS_SQL),
    ("lead_to_deal_lag", jobs.lead_to_deal_lag, crm_reports.LEAD_TO_DEAL_LAG_SQL),
    ("unsent_conversions", jobs.unsent_conversions, crm_reports.UNSENT_CONVERSIONS_SQL),
    ("missing_click_share", jobs.missing_click_share, crm_reports.MISSING_CLICK_SHARE_SQL),
    ("crm_daily_volume", jobs.crm_daily_volume, crm_reports.CRM_DAILY_VOLUME_SQL),
    ("site_volume_alert", jobs.site_volume_alert, crm_reports.SITE_VOLUME_ALERT_SQL),
    ("dark_sites", jobs.dark_sites, crm_reports.DARK_SITES_SQL),
    ("site_volume_zscore", jobs.site_volume_zscore, crm_reports.SITE_VOLUME_ZSCORE_SQL),
    ("seasonal_baseline_alert", jobs.seasonal_baseline_alert, crm_reports.SEASONAL_BASELINE_ALERT_SQL),
    ("ads_host_attribution", jobs.ads_host_attribution, ads_reports.ADS_HOST_ATTRIBUTION_SQL),
    ("ads_join_fanout", jobs.ads_join_fanout, ads_reports.ADS_JOIN_FANOUT_SQL),
    ("ad_key_collisions", jobs.ad_key_collisions, ads_reports.AD_KEY_COLLISIONS_SQL),
    ("unattributed_ads", jobs.unattributed_ads, ads_reports.UNATTRIBUTED_ADS_SQL),
    ("top_ad_groups", jobs.top_ad_groups, ads_reports.TOP_AD_GROUPS_SQL),
    ("ads_repeated_rows", jobs.ads_repeated_rows, ads_reports.ADS_REPEATED_ROWS_SQL),
    ("campaign_site_conversions", jobs.campaign_site_conversions, ads_reports.CAMPAIGN_SITE_CONVERSIONS_SQL),
    ("fractional_ads_attribution", jobs.fractional_ads_attribution,
     ads_reports.FRACTIONAL_ADS_ATTRIBUTION_SQL),
    ("analytics_repeated_rows", jobs.analytics_repeated_rows, ads_reports.ANALYTICS_REPEATED_ROWS_SQL),
    ("deal_type_mix", jobs.deal_type_mix, ads_reports.DEAL_TYPE_MIX_SQL),
    ("host_variants", jobs.host_variants, ads_reports.HOST_VARIANTS_SQL),
    ("view_host_map", jobs.view_host_map, ads_reports.VIEW_HOST_MAP_SQL),
    ("hits_late_arrivals", jobs.hits_late_arrivals, ads_reports.HITS_LATE_ARRIVALS_SQL),
    ("heavy_ad_keys_approx", jobs.heavy_ad_keys_approx, ads_reports.HEAVY_AD_KEYS_APPROX_SQL),
    ("site_clusters", jobs.site_clusters, ads_reports.SITE_CLUSTERS_SQL),
    ("reconcile_full_outer", jobs.reconcile_full_outer, statistics_reports.RECONCILE_FULL_OUTER_SQL),
    ("weekly_reconcile", jobs.weekly_reconcile, statistics_reports.WEEKLY_RECONCILE_SQL),
    ("reconcile_rollup", jobs.reconcile_rollup, statistics_reports.RECONCILE_ROLLUP_SQL),
    ("site_day_rankings", jobs.site_day_rankings, statistics_reports.SITE_DAY_RANKINGS_SQL),
    ("discrepancy_streaks", jobs.discrepancy_streaks, statistics_reports.DISCREPANCY_STREAKS_SQL),
    ("rolling_gap", jobs.rolling_gap, statistics_reports.ROLLING_GAP_SQL),
    ("site_day_health", jobs.site_day_health, statistics_reports.SITE_DAY_HEALTH_SQL),
    ("ads_crm_calibration", jobs.ads_crm_calibration, statistics_reports.ADS_CRM_CALIBRATION_SQL),
    ("deal_level_match", jobs.deal_level_match, statistics_reports.DEAL_LEVEL_MATCH_SQL),
    ("unmatched_crm_deals", jobs.unmatched_crm_deals, statistics_reports.UNMATCHED_CRM_DEALS_SQL),
    ("feed_volume_monitor", jobs.feed_volume_monitor, statistics_reports.FEED_VOLUME_MONITOR_SQL),
    ("crm_deal_upsert", jobs.crm_deal_upsert, deals.CRM_DEAL_UPSERT_SQL),
    ("reconcile_backfill", jobs.reconcile_backfill, statistics_reports.RECONCILE_BACKFILL_SQL),
    ("statistics_restatements", jobs.statistics_restatements, statistics_reports.STATISTICS_RESTATEMENTS_SQL),
    ("reconcile_incremental", jobs.reconcile_incremental, statistics_reports.RECONCILE_INCREMENTAL_SQL),
    ("hits_stream_report", jobs.hits_stream_report, hits_report.HITS_STREAM_REPORT_SQL),
    ("crm_stream_volume", jobs.crm_stream_volume, crm_export.CRM_STREAM_VOLUME_SQL),
    ("crm_stream_dedup", jobs.crm_stream_dedup, crm_export.CRM_STREAM_DEDUP_SQL),
    ("volume_alert_stream", jobs.volume_alert_stream, crm_export.VOLUME_ALERT_STREAM_SQL),
    ("reconcile_stream", jobs.reconcile_stream, reconcile.RECONCILE_CORRECTED_SQL),
    ("missed_paid_deals", jobs.missed_paid_deals, crm_reports.MISSED_PAID_DEALS_SQL),
    ("view_freshness", jobs.view_freshness, ads_reports.VIEW_FRESHNESS_SQL),
    ("ad_host_drift", jobs.ad_host_drift, ads_reports.AD_HOST_DRIFT_SQL),
    ("deal_stage_history", jobs.deal_stage_history, deal_history.DEAL_STAGE_HISTORY_SQL),
    ("conversion_upload", jobs.conversion_upload, uploads.CONVERSION_UPLOAD_SQL),
    ("report_repair", jobs.report_repair, repair.REPORT_REPAIR_SQL),
    ("warehouse_refresh", jobs.warehouse_refresh, warehouse.WAREHOUSE_REFRESH_SQL),
    ("traffic_report", jobs.traffic_report, ingest.TRAFFIC_REPORT_SQL),
    ("breach_breakdown", jobs.breach_breakdown, outcomes.BREACH_BREAKDOWN_SQL),
    ("campaign_outcomes", jobs.campaign_outcomes, outcomes.CAMPAIGN_OUTCOMES_SQL),
    ("crm_recovery_list", jobs.crm_recovery_list, deal_reports.CRM_RECOVERY_LIST_SQL),
    ("deal_journey", jobs.deal_journey, deal_reports.DEAL_JOURNEY_SQL),
    ("repeat_customers", jobs.repeat_customers, deal_reports.REPEAT_CUSTOMERS_SQL),
    ("late_deal_projection", jobs.late_deal_projection, deal_reports.LATE_DEAL_PROJECTION_SQL),
    ("volume_drop_drivers", jobs.volume_drop_drivers, deal_reports.VOLUME_DROP_DRIVERS_SQL),
    ("digest_changes", jobs.digest_changes, alerts.DIGEST_CHANGES_SQL),
    ("scan_table", steps.scan_table, steps.SCAN_TABLE_SQL),
    ("view_registry", steps.view_registry, steps.VIEW_REGISTRY_SQL),
    ("sink_load", steps.sink_load, steps.SINK_LOAD_SQL),
    ("sink_append", steps.sink_append, steps.SINK_APPEND_SQL),
    ("sink_replace", steps.sink_replace, steps.SINK_REPLACE_SQL),
    ("project_columns", steps.project_columns, steps.PROJECT_COLUMNS_SQL),
    ("rename_columns", steps.rename_columns, steps.RENAME_COLUMNS_SQL),
    ("tag_metric", steps.tag_metric, steps.TAG_METRIC_SQL),
    ("filter_channel", steps.filter_channel, steps.FILTER_CHANNEL_SQL),
    ("filter_relative_day", steps.filter_relative_day, steps.FILTER_RELATIVE_DAY_SQL),
    ("filter_date_range", steps.filter_date_range, steps.FILTER_DATE_RANGE_SQL),
    ("filter_dimensions", steps.filter_dimensions, steps.FILTER_DIMENSIONS_SQL),
    ("filter_missing_click", steps.filter_missing_click, steps.FILTER_MISSING_CLICK_SQL),
    ("filter_out_of_band", steps.filter_out_of_band, steps.FILTER_OUT_OF_BAND_SQL),
    ("filter_volume_drop", steps.filter_volume_drop, steps.FILTER_VOLUME_DROP_SQL),
    ("fill_not_set", steps.fill_not_set, steps.FILL_NOT_SET_SQL),
    ("fill_zero", steps.fill_zero, steps.FILL_ZERO_SQL),
    ("join_ads_hostname", steps.join_ads_hostname, steps.JOIN_ADS_HOSTNAME_SQL),
    ("join_three_sources", steps.join_three_sources, steps.JOIN_THREE_SOURCES_SQL),
    ("join_missing_click", steps.join_missing_click, steps.JOIN_MISSING_CLICK_SQL),
    ("join_day_counts", steps.join_day_counts, steps.JOIN_DAY_COUNTS_SQL),
    ("agg_crm_deals", steps.agg_crm_deals, steps.AGG_CRM_DEALS_SQL),
    ("agg_ga_deals", steps.agg_ga_deals, steps.AGG_GA_DEALS_SQL),
    ("agg_ads_deals", steps.agg_ads_deals, steps.AGG_ADS_DEALS_SQL),
    ("agg_missing_click", steps.agg_missing_click, steps.AGG_MISSING_CLICK_SQL),
    ("agg_day_count", steps.agg_day_count, steps.AGG_DAY_COUNT_SQL),
    ("sort_by_measure", steps.sort_by_measure, steps.SORT_BY_MEASURE_SQL),
    ("union_views", steps.union_views, steps.UNION_VIEWS_SQL),
    ("composite_key", steps.composite_key, steps.COMPOSITE_KEY_SQL),
    ("cast_metric", steps.cast_metric, steps.CAST_METRIC_SQL),
    ("parse_date", steps.parse_date, steps.PARSE_DATE_SQL),
    ("format_date", steps.format_date, steps.FORMAT_DATE_SQL),
    ("timestamp_to_date", steps.timestamp_to_date, steps.TIMESTAMP_TO_DATE_SQL),
    ("date_offset", steps.date_offset, steps.DATE_OFFSET_SQL),
    ("gap_percent", steps.gap_percent_values, steps.GAP_PERCENT_SQL),
    ("ratio_percent", steps.ratio_percent_values, steps.RATIO_PERCENT_SQL),
    ("format_percent", steps.format_percent_text, steps.FORMAT_PERCENT_SQL),
    ("parse_percent", steps.parse_percent_values, steps.PARSE_PERCENT_SQL),
    ("volume_message", steps.volume_message, steps.VOLUME_MESSAGE_SQL),
    ("discrepancy_digest", jobs.discrepancy_alert, steps.DISCREPANCY_DIGEST_SQL),
]

# The odd folder is run for the jobs most exposed to NULLs and repeats.
ODD = {"reconcile", "reconcile_corrected", "discrepancy_alert", "daily_ingest", "ingest_backfill",
       "crm_load_validate", "hits_load_validate", "channel_mix", "deal_repeat_counts", "ads_join_fanout",
       "fractional_ads_attribution", "crm_deal_upsert", "hits_stream_report", "crm_stream_dedup",
       "reconcile_full_outer", "view_host_map", "host_variants", "missed_paid_deals", "site_day_health",
       "deal_stage_history", "conversion_upload", "report_repair", "breach_breakdown", "campaign_outcomes", "deal_journey", "repeat_customers"}


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, job, query):
    got = as_rows(job(spark, small_dir).collect())
    assert got == as_rows(duck(small_dir).execute(query).fetchall())


@pytest.mark.parametrize("name,job,query", [c for c in CASES if c[0] in ODD],
                         ids=[c[0] for c in CASES if c[0] in ODD])
def test_odd_rows(spark, odd_dir, name, job, query):
    got = as_rows(job(spark, odd_dir).collect())
    assert got == as_rows(duck(odd_dir).execute(query).fetchall())


def test_missing_ids_are_labelled(spark, small_dir, tmp_path):
    for t in TABLES:
        ids = " REPLACE (NULL::VARCHAR AS ad_group_id)" if t == "google_ads" else ""
        duck(small_dir).execute(f"COPY (SELECT *{ids} FROM {t}) TO '{tmp_path}/{t}.parquet'")
    rows = steps.fill_not_set(spark, str(tmp_path)).collect()
    assert rows and all(r.ad_group_id == r.ad_key == "(not set)" for r in rows)
    assert as_rows(rows) == as_rows(duck(str(tmp_path)).execute(steps.FILL_NOT_SET_SQL).fetchall())


def test_every_result_column_is_named_and_typed(spark, small_dir):
    stats = jobs.reconcile_statistics(spark, small_dir)
    assert stats.dtypes == [
        ("hostname", "string"), ("date", "date"), ("crm_deals", "bigint"), ("ga_deals", "bigint"),
        ("ads_deals", "double"), ("ga_vs_crm", "string"), ("ads_vs_crm", "string"),
        ("deals_without_gclid", "bigint"),
    ]
