"""Streaming jobs. Each runs until the available input is processed and is safe to stop and restart.

Progress and operator state live in the checkpoint folder given to each job, so
a restarted job resumes after the last committed micro-batch: nothing is
skipped and nothing is applied twice. Sinks are either Spark's file sink
(exactly-once through its commit log) or a foreachBatch writer that only adds
folders for its own batch id, so a retried batch is idempotent and no earlier
output is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adlens.operators import changes as CH
from adlens.operators.id_filter import split_by_ids
from adlens.schema import CLEAN_COLUMNS
from adlens.sources import exports as X
from adlens.sources.warehouse import written


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ---- exported files, each ingested exactly once ----

def ingested_records(listings: DataFrame) -> DataFrame:
    """Staging records of newly listed files; a path listed again is ignored."""
    return X.ingest_export_files(listings.dropDuplicates(["path"]))


def stream_export_ingest(listings: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append the records of every newly arrived file to the staging sink at `sink` (parquet).

    The set of ingested paths is operator state in the checkpoint, and the file
    sink commits each micro-batch once, so re-listed files and restarts never
    duplicate records.
    """
    writer = ingested_records(listings).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


# ---- change records ----

def dedup_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery_id once; replays (identical copies) are dropped, late rows pass.

    Seen ids are kept as state without a watermark, because a replay may come
    at any time; use the RocksDB state store for large feeds.
    """
    return deliveries.dropDuplicates(["delivery_id"])


def stream_delivery_dedup(deliveries: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append every distinct change record to the parquet sink at `sink`."""
    writer = dedup_deliveries(deliveries).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


def hourly_counts(deliveries: DataFrame) -> DataFrame:
    """Distinct deliveries per hour of source time and op."""
    return (
        dedup_deliveries(deliveries)
        .groupBy(F.window("delivered_at", "1 hour").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "op",
            F.col("deliveries").cast("bigint"),
        )
    )


BATCH = "_batch"


def _snapshot_into(path: str):
    """foreachBatch writer that adds each micro-batch's full result as a new `_batch=<id>` folder.

    Nothing is deleted: a retried batch rewrites only its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by `_snapshot_into`."""
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max(BATCH).alias(BATCH))
    return snapshots.join(F.broadcast(newest), BATCH).drop(BATCH)


def stream_deliveries_per_hour(deliveries: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep hourly counts of everything seen so far under `sink`; read them with `latest_snapshot`.

    Late records count in their own hour however late they arrive, so the
    window state has no watermark; the result is small (hours x ops) and each
    micro-batch adds it whole as a new snapshot, which is idempotent on replay.
    """
    writer = hourly_counts(deliveries).writeStream.outputMode("complete").foreachBatch(_snapshot_into(sink))
    return _run(writer, checkpoint, available_now)


def watermarked_hourly_counts(deliveries: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Hourly distinct-delivery counts that ignore records later than `delay` behind the newest seen."""
    return (
        deliveries.withWatermark("delivered_at", delay)
        .dropDuplicatesWithinWatermark(["delivery_id"])
        .groupBy(F.window("delivered_at", "1 hour").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "op",
            F.col("deliveries").cast("bigint"),
        )
    )


def closing_record(deliveries: DataFrame, delay: str = "6 hours") -> DataFrame:
    """One record so late in source time that the watermark passes every hour of `deliveries`.

    Sent after the last records of a feed that ends, it has their hours
    reported; its own hour stays open and is never written.
    """
    end = deliveries.agg((F.max("delivered_at") + F.expr(f"INTERVAL {delay}") + F.expr("INTERVAL 2 hours")).alias("delivered_at"))
    columns = [F.col(f.name) if f.name == "delivered_at" else F.lit(None).cast(f.dataType).alias(f.name) for f in deliveries.schema]
    return end.where("delivered_at IS NOT NULL").select(*columns)


def stream_late_watermark(
    deliveries: DataFrame, sink: str, checkpoint: str, delay: str = "6 hours", available_now: bool = True
):
    """Append each hour's counts to `sink` once the watermark closes the hour; later records are dropped."""
    writer = (
        watermarked_hourly_counts(deliveries, delay)
        .writeStream.format("parquet")
        .option("path", sink)
        .outputMode("append")
    )
    return _run(writer, checkpoint, available_now)


# ---- the campaign table kept current from the change stream ----

FULL = "_full"
#: Every so many micro-batches the whole table is written again, so that reads merge few batches of changes.
COMPACT_EVERY = 32


def current_state(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    """Newest row of every campaign in the target (as it was before `before_batch` if given).

    The target has one folder per micro-batch: its changes, or now and then the
    whole table. The last whole table and the changes since then are merged.
    """
    versions = spark.read.parquet(target)
    if before_batch is not None:
        versions = versions.where(F.col(BATCH) < before_batch)
    whole = versions.where(F.col(FULL) == 1).agg(F.max(BATCH)).first()[0]
    if whole is None:
        return CH.latest_per_campaign(versions.drop(FULL, BATCH))
    table, changes = (versions.where(F.expr(f"{BATCH} {which} {whole}")).drop(FULL, BATCH) for which in ("=", ">"))
    untouched, touched = split_by_ids(table, changes)
    return untouched.unionByName(CH.latest_per_campaign(touched.unionByName(changes)))


def initialize_target(clean: DataFrame, target: str, checkpoint: str, before: Callable[[], None] = lambda: None) -> None:
    """Write the clean table as batch -1 after the work of `before`, unless that was completed earlier.

    A note beside the target, written last, says that the first version is
    complete and which checkpoint counts its batches. Without the note a first
    write that was interrupted is done again. Another checkpoint would count
    from 0 again and mix up the order of batches, so it is refused.
    """
    spark = clean.sparkSession
    note = f"{target.rstrip('/')}_owner"
    owner = _read_or_none(spark, note)
    if owner is not None:
        known = owner.first()["checkpoint"]
        if known != checkpoint:
            raise ValueError(f"{target} is kept by the stream with checkpoint {known}; go on with that one or choose a new target")
        return
    before()
    _write_version(CH.base_rows(clean).hint("rebalance"), target, -1, full=True)  # in few files, since every read begins with them
    spark.range(1).select(F.lit(checkpoint).alias("checkpoint")).coalesce(1).write.mode("overwrite").parquet(note)


def _write_version(rows: DataFrame, target: str, batch_id: int, full: bool) -> None:
    """Write rows into the folder of their batch; a repeated write replaces only that folder."""
    placed = rows.withColumns({FULL: F.lit(int(full)), BATCH: F.lit(batch_id).cast("long")})
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FULL, BATCH).parquet(target)


def merge_batch(spark: SparkSession, changes: DataFrame, target: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Add the newest change of every campaign in one micro-batch to the target, or write the whole table if that is due.

    A retried batch writes the same folder again, from the same earlier ones.
    """
    latest = CH.latest_per_campaign(CH.valid_changes(changes))
    due = batch_id % compact_every == compact_every - 1
    if due:
        latest = CH.latest_per_campaign(current_state(spark, target, before_batch=batch_id).unionByName(latest))
    _write_version(latest, target, batch_id, full=due)


def stream_campaign_upsert(
    clean: DataFrame,
    deliveries: DataFrame,
    target: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
    available_now: bool = True,
):
    """Keep the campaign table at `target` current with the change stream.

    A micro-batch writes only the campaigns that it changes, deletes as
    tombstones; every `compact_every` batches the whole table is written.
    Because "newest change wins" is idempotent, replays and re-run
    micro-batches change nothing; a late change never overrides a newer one.
    """
    spark = clean.sparkSession
    initialize_target(clean, target, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, target, batch_id, compact_every)

    writer = deliveries.writeStream.foreachBatch(apply)
    return _run(writer, checkpoint, available_now)


def current_campaigns(spark: SparkSession, target: str) -> DataFrame:
    """Campaigns present in the streamed target table, with the clean table's 16 columns."""
    return CH.live_rows(current_state(spark, target)).select(*CLEAN_COLUMNS)


# ---- the version history kept current from the change stream ----

def version_history(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    """The dated versions of every campaign in the streamed history at `target` (as before `before_batch` if given).

    A batch holds the whole history of each campaign that it changes, so the
    newest batch of a campaign counts.
    """
    batches = spark.read.parquet(f"{target}/history")
    if before_batch is not None:
        batches = batches.where(F.col(BATCH) < before_batch)
    whole = batches.where(F.col(FULL) == 1).agg(F.max(BATCH)).first()[0]
    table, later = (batches.where(F.expr(f"{BATCH} {which} {whole}")) for which in ("=", ">"))
    untouched, touched = split_by_ids(table, later)
    newest = F.rank().over(Window.partitionBy("campaign_id").orderBy(F.col(BATCH).desc()))
    latest = touched.unionByName(later).withColumn("_newest", newest).where("_newest = 1").drop("_newest")
    return untouched.unionByName(latest).drop(FULL, BATCH)


def extend_history(spark: SparkSession, changes: DataFrame, target: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Write anew the versions of all campaigns that one micro-batch changes, with late changes in their place.

    All valid changes are kept as events beside the history; each counts once,
    however often it is delivered. A retried batch writes the same folders again.
    """
    _write_version(CH.valid_changes(CH.distinct_changes(changes)), f"{target}/events", batch_id, full=False)
    events = spark.read.parquet(f"{target}/events").where(F.col(BATCH) <= batch_id)
    changed = events.where(F.col(BATCH) == batch_id).select("campaign_id").distinct()
    _, near = split_by_ids(events, changed)
    known = near.join(changed, "campaign_id", "left_semi").drop(FULL, BATCH).dropDuplicates(["campaign_id", CH.CHANGE_ID])
    versions = written(CH.version_history(known), "versions")
    due = batch_id % compact_every == compact_every - 1
    if due:
        versions = versions.unionByName(version_history(spark, target, before_batch=batch_id).join(changed, "campaign_id", "left_anti"))
    _write_version(versions, f"{target}/history", batch_id, full=due)


def stream_campaign_upsert_history(
    clean: DataFrame, deliveries: DataFrame, target: str, checkpoint: str, compact_every: int = COMPACT_EVERY, available_now: bool = True
):
    """Keep the version history of all campaigns, and their current table at `target`/current, up to date with the change stream.

    A micro-batch writes only the campaigns that it changes. A late change goes
    between versions written before, and those around it are corrected.
    """
    spark = clean.sparkSession
    current = f"{target}/current"

    def first_versions() -> None:
        base = written(CH.base_rows(clean), "versions")
        _write_version(base, f"{target}/events", -1, full=False)
        _write_version(CH.only_versions(base), f"{target}/history", -1, full=True)

    initialize_target(clean, current, checkpoint, first_versions)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = written(batch, "changes")
        extend_history(spark, changes, target, batch_id, compact_every)
        merge_batch(spark, changes, current, batch_id, compact_every)

    return _run(deliveries.writeStream.foreachBatch(apply), checkpoint, available_now)
