"""Declared schemas of the input and output tables.

Inputs are cast to these once, at the read, so every job sees the same
types whatever the files carry.
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L, B, DB, TS = T.StringType(), T.DateType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.TimestampType()

CRM = _schema(
    ("deal_id", S), ("date", D), ("lead_date", D), ("source", S), ("utm_source", S),
    ("google_client_id", S), ("click_id", S), ("url", S), ("previous_stage", S),
    ("current_stage", S), ("conversion_sent", B), ("property_id", S), ("exported_at", TS),
)

GOOGLE_ADS = _schema(
    ("date", D), ("external_customer_id", S), ("campaign_id", S), ("ad_group_id", S),
    ("conversions", DB),
)

# The stored analytics report as it lands: dates and counts are still text.
GOOGLE_ANALYTICS_RAW = _schema(
    ("date", S), ("hostname", S), ("eventAction", S), ("eventLabel", S),
    ("adwordsCustomerID", S), ("adwordsCampaignID", S), ("adwordsAdGroupID", S),
    ("adwordsCreativeID", S), ("totalEvents", S),
)

# The analytics report once typed; this is also what the ingest jobs write.
REPORT_DIMENSIONS = [
    "date", "hostname", "eventAction", "eventLabel",
    "adwordsCustomerID", "adwordsCampaignID", "adwordsAdGroupID", "adwordsCreativeID",
]
ANALYTICS_REPORT = _schema(
    ("date", D), ("hostname", S), ("eventAction", S), ("eventLabel", S),
    ("adwordsCustomerID", S), ("adwordsCampaignID", S), ("adwordsAdGroupID", S),
    ("adwordsCreativeID", S), ("totalEvents", L),
)

HITS = _schema(
    ("viewId", S), ("date", S), ("hostname", S), ("eventCategory", S), ("sourceMedium", S),
    ("eventAction", S), ("eventLabel", S), ("adwordsCustomerID", S), ("adwordsCampaignID", S),
    ("adwordsAdGroupID", S), ("adwordsCreativeID", S), ("totalEvents", S),
    ("hit_ts", TS), ("received_at", TS),
)

REPORT_VIEWS = _schema(("viewId", S))

ALERT_RECIPIENTS = _schema(("rule", S), ("recipient", S), ("active", B))

STATISTICS = _schema(
    ("hostname", S), ("date", D), ("crm_deals", L), ("ga_deals", L), ("ads_deals", DB),
    ("ga_vs_crm", S), ("ads_vs_crm", S), ("deals_without_gclid", L),
)

VIEW_STATUS = _schema(
    ("viewId", S), ("date", D), ("hits", L), ("bad_hits", L), ("status", S), ("listed", L),
)

OUTBOX = _schema(
    ("as_of", D), ("rule", S), ("recipient", S), ("subject", S), ("body", S),
)

TABLES = {
    "crm": CRM,
    "google_ads": GOOGLE_ADS,
    "google_analytics": GOOGLE_ANALYTICS_RAW,
    "hits": HITS,
    "report_views": REPORT_VIEWS,
    "alert_recipients": ALERT_RECIPIENTS,
}
