"""The campaign change feed: replays, validation, merge, history and audit.

Changes are ordered per campaign by (delivered_at, delivery_id); the batch a
change arrived in plays no part, so a late change never overrides a newer one.
Because "latest change wins" is a maximum over a total order, merging is
idempotent and order-independent: applying the same changes twice, or in
several pieces, gives the same table. The streaming merge relies on this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import parsing as P
from adlens.operators.cleaning import parsed_columns
from adlens.operators.id_filter import split_by_ids
from adlens.operators.ordering import sequence_within
from adlens.schema import CLEAN_COLUMNS, DECIMAL_COLUMNS, DELIVERY_COLUMNS
from adlens.sources.warehouse import written

# Bookkeeping columns of a merged campaign row.
CHANGE_TS = "_change_ts"
CHANGE_ID = "_change_id"
DELETED = "_deleted"


def distinct_changes(deliveries: DataFrame) -> DataFrame:
    """One row per delivery_id; replays are identical copies, so any copy will do."""
    return deliveries.select(*DELIVERY_COLUMNS).dropDuplicates(["delivery_id"])


def change_reason() -> Column:
    """Why an upsert cannot be applied: bad_cost, else bad_roi; NULL when it is valid or a delete."""
    cost = P.parse_currency("acquisition_cost")
    roi = P.parse_decimal("roi", *DECIMAL_COLUMNS["roi"])
    return F.when(F.col("op") == "U", F.when(cost.isNull(), "bad_cost").when(roi.isNull(), "bad_roi"))


def quarantine_invalid_changes(deliveries: DataFrame) -> DataFrame:
    """Distinct upserts whose cost or ROI does not parse, with the reason."""
    return (
        distinct_changes(deliveries)
        .select("delivery_id", "campaign_id", "delivered_at", change_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Applicable changes as merge rows: the parsed record plus change bookkeeping.

    Deletes carry NULL record columns and _deleted = true. Replays stay if there
    are any: where only the latest change counts, copies do no harm.
    """
    ok = changes.where((F.col("op") == "D") | ((F.col("op") == "U") & change_reason().isNull()))
    return ok.select(
        *parsed_columns(ok),
        F.col("delivered_at").alias(CHANGE_TS),
        F.col("delivery_id").alias(CHANGE_ID),
        (F.col("op") == "D").alias(DELETED),
    )


def base_rows(clean: DataFrame) -> DataFrame:
    """Clean rows as merge rows that are older than any change."""
    return clean.select(
        *CLEAN_COLUMNS,
        F.lit(None).cast("timestamp").alias(CHANGE_TS),
        F.lit(None).cast("bigint").alias(CHANGE_ID),
        F.lit(False).alias(DELETED),
    )


def _latest_first() -> list[Column]:
    return [F.col(CHANGE_TS).desc_nulls_last(), F.col(CHANGE_ID).desc_nulls_last()]


def latest_per_campaign(merge_rows: DataFrame) -> DataFrame:
    """Keep the newest merge row of every campaign (deletes included, as tombstones).

    A row_number() = 1 filter lets Spark trim each campaign to one row per
    input partition before the shuffle.
    """
    w = Window.partitionBy("campaign_id").orderBy(*_latest_first())
    return merge_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merged_state(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The newest row of every campaign after the feed, tombstones of deleted campaigns kept.

    Only campaigns that the feed may name are compared.
    """
    changes = valid_changes(deliveries)
    untouched, touched = split_by_ids(base_rows(clean), changes)
    return untouched.unionByName(latest_per_campaign(touched.unionByName(changes)))


def replaced_rows(clean: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows that the feed replaces or deletes, and the rows that it puts in.

    Only campaigns named in the feed are in either; every valid change is newer than a clean row.
    """
    latest = written(latest_per_campaign(valid_changes(deliveries)), "latest-changes")
    return clean.join(latest.select("campaign_id"), "campaign_id", "left_semi"), live_rows(latest)


def live_rows(state: DataFrame) -> DataFrame:
    """Campaigns present in a merged state, with the clean table's 16 columns."""
    return state.where(~F.col(DELETED)).select(*CLEAN_COLUMNS)


def upsert_campaign_deliveries(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The clean table after the whole change feed: latest valid change wins, deletes remove."""
    return live_rows(merged_state(clean, deliveries))


def campaign_version_history(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Dated versions of every campaign: its clean row, then one per valid upsert.

    valid_to is the time of the next valid change of either kind; a delete ends
    the current version and adds none.
    """
    changes = valid_changes(distinct_changes(deliveries))
    untouched, touched = split_by_ids(base_rows(clean), changes)
    return version_history(touched.unionByName(changes)).unionByName(only_versions(untouched))


def only_versions(base: DataFrame) -> DataFrame:
    """The version history of campaigns that have one merge row each and no change."""
    return base.select(
        "campaign_id",
        F.lit(1).alias("version"),
        F.col(CHANGE_TS).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *[c for c in CLEAN_COLUMNS if c != "campaign_id"],
    )


def version_history(events: DataFrame) -> DataFrame:
    """Dated versions from merge rows, each of them once: clean rows and valid changes.

    Events are sequenced with `ordering.sequence_within`, so a campaign with an
    enormous change history is spread over range partitions rather than sorted
    in one task.
    """
    order = [F.col(CHANGE_TS).asc_nulls_first(), F.col(CHANGE_ID).asc_nulls_first()]
    # One pass: the next event of either kind ends a version; versions are
    # numbered by a running count of the events that are not deletes.
    sequenced = sequence_within(
        events, "campaign_id", order, CHANGE_TS, position="version", following="valid_to",
        weight=(~F.col(DELETED)).cast("int"),
    )
    return sequenced.where(~F.col(DELETED)).select(
        "campaign_id",
        F.col("version").cast("int"),
        F.col(CHANGE_TS).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[c for c in CLEAN_COLUMNS if c != "campaign_id"],
    )


def delivery_batch_audit(deliveries: DataFrame) -> DataFrame:
    """Per batch: rows, distinct deliveries, replays, late changes, deletes and time range.

    A change is late when it is older than the newest change of any earlier
    batch. The newest-so-far time is computed over one row per batch (a small
    table, broadcast back), not over raw rows.
    """
    raw = deliveries.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("delivered_at").alias("min_delivered_at"),
        F.max("delivered_at").alias("max_delivered_at"),
    )
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    bounds = raw.select("batch_no", F.max("max_delivered_at").over(earlier).alias("_earlier_max"))
    distinct = deliveries.select("delivery_id", "batch_no", "delivered_at", "op").dropDuplicates(
        ["delivery_id", "batch_no"]
    )
    per = (
        distinct.join(F.broadcast(bounds), "batch_no")
        .groupBy("batch_no")
        .agg(
            F.count(F.lit(1)).alias("distinct_deliveries"),
            F.count_if(F.col("delivered_at") < F.col("_earlier_max")).alias("late_deliveries"),
            F.count_if(F.col("op") == "D").alias("deletes"),
        )
    )
    return (
        raw.join(per, "batch_no")
        .select(
            F.col("batch_no").cast("int"),
            F.col("row_count").cast("bigint"),
            F.col("distinct_deliveries").cast("bigint"),
            (F.col("row_count") - F.col("distinct_deliveries")).cast("bigint").alias("replayed_rows"),
            F.col("late_deliveries").cast("bigint"),
            F.col("deletes").cast("bigint"),
            "min_delivered_at",
            "max_delivered_at",
        )
        .orderBy("batch_no")
    )
