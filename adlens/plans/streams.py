"""Streaming jobs run over the raw tables: the table is read as a stream of arriving files.

Each run uses fresh checkpoint and output folders under the session's
checkpoint root, processes everything available, and returns the output table.
Jobs for which the order of arrival matters get the change feed as it was
delivered: in parts by batch number, one trigger each, resuming from the
checkpoint every time. Pointed at a landing folder instead, the same jobs run
continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.plans import inputs
from adlens.plans.changes import CAMPAIGN_VERSION_HISTORY_SQL, UPSERT_CAMPAIGN_DELIVERIES_SQL
from adlens.sources.tables import table_path
from adlens.sources.warehouse import new_run_folder
from adlens.streaming import jobs as J
from adlens.streaming import sources as S


def _arriving(data_dir: str, name: str) -> str:
    """Table `name` as a streaming source, be it one file or a folder of files.

    A stream takes a single file only by a pattern, so the name is put in braces.
    """
    return table_path(data_dir, f"{{{name}}}")


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_folder(spark, name)
    return f"{run}/output", f"{run}/checkpoint"


#: Parts in which the change feed arrives.
ARRIVALS = 4


def _as_delivered(feed: DataFrame, landing: str, resume: Callable[[], None]) -> None:
    """Land `feed` in `batch_no` order, calling `resume` after each part to take it in."""
    first, last = feed.agg(F.min("batch_no"), F.max("batch_no")).first()
    if first is None:
        first, last = 0, 0
    bounds = [first + (last + 1 - first) * i // ARRIVALS for i in range(ARRIVALS + 1)]
    for low, high in zip(bounds, bounds[1:]):
        if low < high:
            feed.where(F.col("batch_no").between(low, high - 1)).write.mode("append").parquet(landing)
            resume()


def stream_delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change record, emitted once by a streaming dedup."""
    out, ckpt = _folders(spark, "stream_delivery_dedup")
    J.stream_delivery_dedup(S.delivery_stream(spark, _arriving(data_dir, "campaign_deliveries")), out, ckpt)
    return spark.read.parquet(out)


def stream_deliveries_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change records per hour of source time and operation, late records included."""
    out, ckpt = _folders(spark, "stream_deliveries_per_hour")
    J.stream_deliveries_per_hour(S.delivery_stream(spark, _arriving(data_dir, "campaign_deliveries")), out, ckpt)
    return J.latest_snapshot(spark, out)


def stream_late_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change counts from a stream whose watermark drops records that arrive too late."""
    out, ckpt = _folders(spark, "stream_late_watermark")
    landing = f"{out}_landing"
    feed = inputs.deliveries(spark, data_dir)
    resume = lambda: J.stream_late_watermark(S.delivery_stream(spark, landing), out, ckpt)
    _as_delivered(feed, landing, resume)
    J.closing_record(feed).write.mode("append").parquet(landing)
    resume()
    return spark.read.parquet(out)


def stream_campaign_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table kept current by streaming the change feed into it."""
    out, ckpt = _folders(spark, "stream_campaign_upsert")
    landing = f"{out}_landing"
    clean = inputs.clean(spark, data_dir)
    resume = lambda: J.stream_campaign_upsert(clean, S.delivery_stream(spark, landing), out, ckpt)
    _as_delivered(inputs.deliveries(spark, data_dir), landing, resume)
    return J.current_campaigns(spark, out)


def stream_campaign_upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history of every campaign, kept up to date by streaming the change feed."""
    out, ckpt = _folders(spark, "stream_campaign_upsert_history")
    landing = f"{out}_landing"
    clean = inputs.clean_once(spark, data_dir)
    resume = lambda: J.stream_campaign_upsert_history(clean, S.delivery_stream(spark, landing), out, ckpt)
    _as_delivered(inputs.deliveries(spark, data_dir), landing, resume)
    return J.version_history(spark, out)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging records of the exported files, each file ingested once by a stream."""
    out, ckpt = _folders(spark, "stream_export_ingest")
    J.stream_export_ingest(S.listing_stream(spark, _arriving(data_dir, "export_files")), out, ckpt)
    return spark.read.parquet(out)


# ---- Reference SQL (DuckDB) stating the final output of each stream ----

STREAM_DELIVERY_DEDUP_SQL = """
SELECT DISTINCT delivery_id, batch_no, timezone('UTC', delivered_at) AS delivered_at, op, campaign_id, company,
       campaign_type, target_audience, duration, channel_used, conversion_rate, acquisition_cost, roi, location,
       language, clicks, impressions, engagement_score, customer_segment, campaign_date
FROM campaign_deliveries"""

STREAM_DELIVERIES_PER_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', delivered_at)) AS window_start,
       date_trunc('hour', timezone('UTC', delivered_at)) + INTERVAL 1 HOUR AS window_end,
       op, count(DISTINCT delivery_id) AS deliveries
FROM campaign_deliveries GROUP BY 1, 2, 3"""

STREAM_CAMPAIGN_UPSERT_SQL = UPSERT_CAMPAIGN_DELIVERIES_SQL
STREAM_CAMPAIGN_UPSERT_HISTORY_SQL = CAMPAIGN_VERSION_HISTORY_SQL
