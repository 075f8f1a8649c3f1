"""Confidence intervals of KPIs by resampling."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A channel's rows are dealt at random to so many groups, and samples draw whole groups.
GROUPS = 20_000
SAMPLES = 2_000
#: Per KPI the sums whose ratio it is, and its factor.
KPIS = {"avg_roi": ("roi", "roi_rows", 1), "avg_conversion_rate_pct": ("rate", "rate_rows", 100), "overall_ctr": ("clicks", "impressions", 100)}
_RESULT = "channel_used string, kpi string, value double, lower double, upper double"


def _intervals(groups: pa.Table) -> pa.Table:
    """KPIs of one channel from the sums of its groups, with 2.5% and 97.5% quantiles over random samples."""
    groups = groups.sort_by("part")
    names = sorted({name for total, count, _ in KPIS.values() for name in (total, count)})
    sums = np.stack([groups[name].to_numpy().astype(float) for name in names])
    channel = groups["channel_used"][0].as_py()
    random = np.random.default_rng(zlib.crc32(repr(channel).encode()))
    # Each group comes up in a sample as often as a Poisson draw says, which is drawing with replacement.
    step = max(1, (1 << 22) // sums.shape[1])
    drawn = np.concatenate([random.poisson(1.0, (min(step, SAMPLES - at), sums.shape[1])) @ sums.T for at in range(0, SAMPLES, step)])
    rows = []
    for kpi, (total, count, factor) in KPIS.items():
        top, bottom = names.index(total), names.index(count)
        if not sums[bottom].sum() or not groups[f"{total}_known"].to_numpy().any():
            rows.append((channel, kpi, None, None, None))
            continue
        able = drawn[:, bottom] != 0
        low, high = np.quantile(factor * drawn[able, top] / drawn[able, bottom], [0.025, 0.975])
        rows.append((channel, kpi, factor * sums[top].sum() / sums[bottom].sum(), float(low), float(high)))
    types = [pa.string(), pa.string(), pa.float64(), pa.float64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["channel_used", "kpi", "value", "lower", "upper"])


def kpi_confidence_intervals(clean: DataFrame) -> DataFrame:
    """Mean ROI, mean conversion rate and overall click-through rate per channel, with 95% confidence intervals.

    Rows are first summed by channel and random group, so the samples cost the same
    however many rows a channel has, and groups of up to some thousand rows are
    sampled row by row. All are NULL where the KPI is.
    """
    part = F.pmod(F.xxhash64("campaign_id"), F.lit(GROUPS)).alias("part")
    total = lambda column, name: [F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias(name), (F.count(column) > 0).alias(f"{name}_known")]
    groups = clean.groupBy("channel_used", part).agg(
        *total("roi", "roi"),
        F.count("roi").alias("roi_rows"),
        *total("conversion_rate", "rate"),
        F.count("conversion_rate").alias("rate_rows"),
        *total("clicks", "clicks"),
        *total("impressions", "impressions"),
    )
    return groups.groupBy("channel_used").applyInArrow(_intervals, _RESULT)
