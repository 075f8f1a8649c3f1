"""Column names, types and limits of the campaign tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 text columns that follow campaign_id in staging, in table order.
TEXT_COLUMNS = [
    "company",
    "campaign_type",
    "target_audience",
    "duration",
    "channel_used",
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "location",
    "language",
    "clicks",
    "impressions",
    "engagement_score",
    "customer_segment",
    "campaign_date",
]
STAGING_COLUMNS = ["campaign_id", *TEXT_COLUMNS]

STAGING_SCHEMA = T.StructType(
    [T.StructField("campaign_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)

# Typed clean table, as declared by the campaign warehouse.
CLEAN_TYPES = {
    "campaign_id": "bigint",
    "company": "string",
    "campaign_type": "string",
    "target_audience": "string",
    "duration": "string",
    "channel_used": "string",
    "conversion_rate": "decimal(6,4)",
    "acquisition_cost": "decimal(12,2)",
    "roi": "decimal(8,4)",
    "location": "string",
    "language": "string",
    "clicks": "int",
    "impressions": "int",
    "engagement_score": "int",
    "customer_segment": "string",
    "campaign_date": "date",
}
CLEAN_COLUMNS = list(CLEAN_TYPES)

DECIMAL_COLUMNS = {"conversion_rate": (6, 4), "acquisition_cost": (12, 2), "roi": (8, 4)}
INTEGER_COLUMNS = ["clicks", "impressions", "engagement_score"]

# Declared character limits of the staging columns (VARCHAR sizes).
TEXT_LIMITS = {
    "company": 100,
    "campaign_type": 50,
    "target_audience": 50,
    "duration": 20,
    "channel_used": 50,
    "conversion_rate": 20,
    "acquisition_cost": 20,
    "roi": 20,
    "location": 50,
    "language": 30,
    "clicks": 20,
    "impressions": 20,
    "engagement_score": 20,
    "customer_segment": 50,
    "campaign_date": 20,
}

# Header of an exported campaign CSV file, in column order.
EXPORT_HEADER = [
    "Campaign_ID",
    "Company",
    "Campaign_Type",
    "Target_Audience",
    "Duration",
    "Channel_Used",
    "Conversion_Rate",
    "Acquisition_Cost",
    "ROI",
    "Location",
    "Language",
    "Clicks",
    "Impressions",
    "Engagement_Score",
    "Customer_Segment",
    "Date",
]

DELIVERY_COLUMNS = ["delivery_id", "batch_no", "delivered_at", "op", "campaign_id", *TEXT_COLUMNS]
