"""Customers' paths through channels: fair shares of conversions, and sequences that many follow.

A path is an unbroken run of a customer's touches; it is converted if a
conversion follows and lost otherwise. Channel names count without surrounding
white space and in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.ordering import sequence_within
from adlens.sources.warehouse import written

#: Coalitions double with every channel.
MAX_CHANNELS = 20


def channel_name(channel: Column | str) -> Column:
    """A channel without surrounding white space and in lower case."""
    return F.lower(F.regexp_replace(channel, r"(?U)^\s+|\s+$", ""))


def known_touches(touches: DataFrame) -> DataFrame:
    """Touches of known customers with known campaigns; replays count once."""
    return touches.where("customer_id IS NOT NULL AND campaign_id IS NOT NULL").dropDuplicates(["touch_id"])


def with_channel(touches: DataFrame, clean: DataFrame) -> DataFrame:
    """Touches with the `channel` of their campaign, NULL if the clean table has none."""
    channels = clean.where("campaign_id IS NOT NULL").select("campaign_id", channel_name("channel_used").alias("channel"))
    return touches.join(channels, "campaign_id", "left")


def path_events(clean: DataFrame, touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Touches and conversions with the number of their path: customer_id, path, at, id, channel and is_touch.

    A conversion belongs to the path that it ends, which has no touch if another
    conversion came right before.
    """
    touched = with_channel(known_touches(touches), clean).select(
        "customer_id", F.col("touched_at").alias("at"), F.lit(True).alias("is_touch"), F.col("touch_id").alias("id"), "channel"
    )
    converted = conversions.where("customer_id IS NOT NULL").select(
        "customer_id", F.col("converted_at").alias("at"), F.lit(False).alias("is_touch"), F.col("conversion_id").alias("id"), F.lit(None).cast("string").alias("channel")
    )
    order = [F.col("at"), F.col("is_touch").desc(), F.col("id")]
    ends = (~F.col("is_touch")).cast("int")
    events = sequence_within(touched.unionByName(converted), "customer_id", order, "at", position="path", weight=ends)
    return events.select("customer_id", (F.col("path") - ends).alias("path"), "at", "id", "channel", "is_touch")


def _place(channel: str, names: list[str | None]) -> Column:
    """The place of a channel in `names`, from 0; NULL if it isn't there."""
    missing = F.lit(names.index(None) if None in names else None).cast("int")
    found = F.array_position(F.array(*[F.lit(n).cast("string") for n in names]), F.col(channel)).cast("int") - 1
    return F.when(F.col(channel).isNull(), missing).when(found >= 0, found)


def shapley_values(paths: np.ndarray, converted: np.ndarray) -> np.ndarray:
    """Each player's mean contribution to the share of `converted` among `paths`, both counted by coalition (bit mask).

    A coalition is worth the share among the paths of all its subsets.
    """
    players = len(paths).bit_length() - 1
    within = np.stack([paths, converted]).astype(float)
    for player in range(players):  # adds up all subsets
        pairs = within.reshape(2, -1, 2, 1 << player)
        pairs[:, :, 1] += pairs[:, :, 0]
    worth = np.divide(within[1], within[0], out=np.zeros(len(paths)), where=within[0] > 0)
    coalition = np.arange(len(paths))
    sizes = np.bitwise_count(coalition)
    weights = np.array([factorial(s) * factorial(players - 1 - s) / factorial(players) if s < players else 0 for s in range(players + 1)])
    without = [coalition[(coalition >> player) & 1 == 0] for player in range(players)]
    return np.array([(weights[sizes[w]] * (worth[w | 1 << player] - worth[w])).sum() for player, w in enumerate(without)])


def channel_shapley_value(clean: DataFrame, touches: DataFrame, conversions: DataFrame, max_channels: int = MAX_CHANNELS) -> DataFrame:
    """Per channel: the paths it is part of, and its fair share of all conversions by what it adds to every set of others.

    Paths are counted by their set of channels, so what reaches the driver is
    bounded by the number of channels. More than `max_channels` are refused.
    """
    events = written(path_events(clean, touches, conversions), "paths")
    names = [r[0] for r in events.where("is_touch").select("channel").distinct().orderBy("channel").limit(max_channels + 1).collect()]
    if len(names) > max_channels:
        raise ValueError(f"there are more than {max_channels} channels; merge the small ones first")
    member = F.when(F.col("is_touch"), F.expr("shiftleft(1, place)"))
    sets = events.withColumn("place", _place("channel", names)).groupBy("customer_id", "path").agg(F.bit_or(member).alias("members"), F.bool_or(~F.col("is_touch")).alias("converted"))
    counts = sets.where("members IS NOT NULL").groupBy("members").agg(F.count(F.lit(1)), F.count_if("converted")).collect()
    paths, converted = np.zeros((2, 1 << len(names)), np.int64)
    for members, n, ending in counts:
        paths[members], converted[members] = n, ending
    shares = shapley_values(paths, converted) * paths.sum()
    part = [int(paths[(np.arange(len(paths)) >> i) & 1 == 1].sum()) for i in range(len(names))]
    rows = [(name, n, round(float(share), 6) + 0.0) for name, n, share in zip(names, part, shares)]
    return clean.sparkSession.createDataFrame(rows, "channel string, paths long, conversions double")


def _thinned(longest: int):
    """Drop touches that no sequence of up to `longest` channels needs to be found in a path.

    A sequence is found by taking the first touch of each of its channels after
    the one before. A touch is needed for sequences from the length of the
    shortest one that takes it in this way. Rows arrive in order; a path that began
    in another task starts afresh, which only keeps more touches.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, since = None, {}
        for batch in batches:
            kept = []
            for row, (customer, number, channel) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("customer_id", "path", "place")))):
                if path != (customer, number):
                    path, since = (customer, number), {}
                # Per channel the shortest such length since its last touch; a path starts with length 0.
                length = since.get(channel, 0) + 1
                if length <= longest:
                    kept.append(row)
                since = {c: min(known, length) for c, known in since.items()} | {channel: length}
            yield batch.take(pa.array(kept, pa.int64()))

    return thin


def _counted(sequences: list[str]):
    """Count in how many paths, and in how many converted ones, each of the `sequences` (of one length) is contained."""
    tree: dict = {}
    for number, sequence in enumerate(sequences):
        node = tree
        for channel in sequence[:-1]:
            node = node.setdefault(channel, {})
        node[sequence[-1]] = number

    def contained(word: str, node: dict, start: int) -> Iterator[int]:
        for channel, child in node.items():
            at = word.find(channel, start)
            if at >= 0:
                yield from contained(word, child, at + 1) if isinstance(child, dict) else (child,)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, len(sequences)), np.int64)
        for batch in batches:
            for places, paths, conversions in zip(*(column.to_pylist() for column in batch.columns)):
                for number in contained("".join(map(chr, places)), tree, 0):
                    found[0, number] += paths
                    found[1, number] += conversions
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sequences)), pa.int32()), pa.array(found[0]), pa.array(found[1])], ["number", "paths", "conversions"])

    return count


def frequent_channel_paths(clean: DataFrame, touches: DataFrame, conversions: DataFrame, min_percent: int = 5) -> DataFrame:
    """Sequences of channels that at least `min_percent` % of all paths contain: sequence, paths, conversions, conversion_rate.

    Other touches may stand between those of a sequence. Sequences are grown by
    one channel at a time, and only from frequent ones. A path with a great many
    touches is thinned out where it lies before it is put together.
    """
    spark = clean.sparkSession
    events = written(path_events(clean, touches, conversions), "paths")
    ends = F.bool_or(~F.col("is_touch")).cast("int").alias("conversions")
    paths = written(events.groupBy("customer_id", "path").agg(F.count_if("is_touch").alias("touches"), ends).where("touches > 0"), "paths")
    total = paths.count()
    least = max(1, -(-total * min_percent // 100))
    lengths = paths.groupBy("touches").agg(F.count(F.lit(1)).alias("n"))
    as_long = F.sum("n").over(Window.orderBy(F.col("touches").desc()))
    longest = lengths.withColumn("as_long", as_long).where(F.col("as_long") >= least).agg(F.max("touches")).first()[0] or 0
    common = events.where("is_touch").select("customer_id", "path", "channel").distinct().groupBy("channel").count().where(F.col("count") >= least)
    names = [r[0] for r in common.orderBy("channel").collect()]  # few: each is in a fair share of all paths
    rows: list[tuple] = []
    if names:
        steps = events.where("is_touch").withColumn("place", _place("channel", names)).where("place IS NOT NULL").select("customer_id", "path", "at", "id", "place")
        order = ["customer_id", "path", "at", "id"]
        thin = steps.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_thinned(longest), steps.schema)
        whole = thin.groupBy("customer_id", "path").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "id", "place"))), lambda t: t["place"]).alias("places"))
        same = whole.join(paths, ["customer_id", "path"]).groupBy("places").agg(F.count(F.lit(1)).alias("paths"), F.sum("conversions").alias("conversions"))
        words = written(same, "paths")
        single = [chr(place) for place in range(len(names))]
        grown = single
        while grown:
            counts = words.mapInArrow(_counted(grown), "number int, paths long, conversions long").groupBy("number")
            found = counts.agg(F.sum("paths").alias("paths"), F.sum("conversions").alias("conversions")).where(F.col("paths") >= least).collect()
            frequent = {grown[r["number"]]: r for r in found}
            rows += [([names[ord(c)] for c in sequence], r["paths"], r["conversions"], r["conversions"] / r["paths"]) for sequence, r in frequent.items()]
            grown = [sequence + c for sequence in frequent for c in single if (sequence + c)[1:] in frequent]
    return spark.createDataFrame(rows, "sequence array<string>, paths long, conversions long, conversion_rate double")
