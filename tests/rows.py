"""Builders of small made-up campaign rows for tests."""

from __future__ import annotations

import datetime

from adlens.schema import STAGING_SCHEMA, TEXT_COLUMNS
from adlens.sources.tables import DELIVERY_SCHEMA

# A typical, fully valid staging record (made up for the tests).
BASE = {
    "company": "Acme Media",
    "campaign_type": "Email",
    "target_audience": "Men 18-24",
    "duration": "30 days",
    "channel_used": "Email",
    "conversion_rate": "0.05",
    "acquisition_cost": "$1,000.00",
    "roi": "2.50",
    "location": "Northbridge",
    "language": "English",
    "clicks": "100",
    "impressions": "1000",
    "engagement_score": "5",
    "customer_segment": "Foodies",
    "campaign_date": "2021-03-15",
}


def staging_row(campaign_id, **fields):
    rec = {**BASE, **fields}
    return (campaign_id, *[rec[c] for c in TEXT_COLUMNS])


def staging(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def delivery_row(delivery_id, batch_no, at, op, campaign_id, **fields):
    if op == "D":
        texts = [None] * len(TEXT_COLUMNS)
    else:
        rec = {**BASE, **fields}
        texts = [rec[c] for c in TEXT_COLUMNS]
    when = datetime.datetime.fromisoformat(at).replace(tzinfo=datetime.timezone.utc)
    return (delivery_id, batch_no, when, op, campaign_id, *texts)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)
