"""Summary statistics, correlations, sketches and models over the clean table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.ordering import rows_before
from adlens.sources.warehouse import written

# Columns summarised by describe_numeric, in report order.
DESCRIBED_COLUMNS = [
    "campaign_id",
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "clicks",
    "impressions",
    "engagement_score",
    "ctr",
    "campaign_date",
]
QUARTILES = [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]


def unrounded_ctr() -> Column:
    """100 x clicks / impressions as a double, NULL when impressions is 0 or NULL."""
    return F.try_divide(F.col("clicks").cast("double") * 100, F.col("impressions").cast("double"))


def numeric_long(clean: DataFrame) -> DataFrame:
    """(column_name, value double) for every described column of every row."""
    exprs = []
    for name in DESCRIBED_COLUMNS:
        if name == "ctr":
            value = unrounded_ctr()
        elif name == "campaign_date":
            value = F.unix_date(F.col("campaign_date")).cast("double")
        else:
            value = F.col(name).cast("double")
        exprs.append(F.struct(F.lit(name).alias("column_name"), value.alias("value")))
    return clean.select(F.inline(F.array(*exprs)))


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _report(stats: DataFrame) -> DataFrame:
    """One row per described column, in report order; count 0 and NULL statistics when it has no values.

    The list of described columns is a fixed literal, so the report has all
    its rows even when the input is empty.
    """
    spark = stats.sparkSession
    names = spark.createDataFrame(
        [(n, i) for i, n in enumerate(DESCRIBED_COLUMNS)], "column_name string, _position int"
    )
    return (
        F.broadcast(names)
        .join(stats, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            *[F.col(c).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
            "_position",
        )
        .orderBy("_position")
        .drop("_position")
    )


def exact_quartiles(long: DataFrame, counts: DataFrame) -> DataFrame:
    """Exact interpolated quartiles per column_name.

    Values are first counted per distinct value (a hot value collapses in the
    partial aggregation), then each distinct value learns how many values sort
    before it through `rows_before`, so the positions (count - 1) x q are found
    without sorting any column in a single task.
    """
    per_value = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    placed = rows_before(
        per_value, [F.col("column_name").asc(), F.col("value").asc()], weight="_n", out="_before"
    )
    starts = placed.groupBy("column_name").agg(F.min("_before").alias("_start"))
    local = placed.join(F.broadcast(starts), "column_name").join(
        F.broadcast(counts.select("column_name", "count")), "column_name"
    )
    lo_hi = []
    for name, q in QUARTILES:
        pos = (F.col("count") - 1) * F.lit(q)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("count") - 1)
        first = F.col("_before") - F.col("_start")
        last = first + F.col("_n")
        lo_hi += [
            F.max(F.when((first <= lo) & (lo < last), F.col("value"))).alias(f"{name}_lo"),
            F.max(F.when((first <= hi) & (hi < last), F.col("value"))).alias(f"{name}_hi"),
            F.max(pos - lo).alias(f"{name}_frac"),
        ]
    picked = local.groupBy("column_name").agg(*lo_hi)
    return picked.select(
        "column_name",
        *[
            (F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_frac")).alias(n)
            for n, _ in QUARTILES
        ],
    )


def describe_numeric(clean: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    long = numeric_long(clean)
    moments = _moments(long)
    quartiles = exact_quartiles(long, moments)
    stats = moments.join(quartiles, "column_name", "left")
    return _report(stats)


def approx_describe_numeric(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """describe_numeric with approximate quartiles (percentile_approx), one pass, bounded memory."""
    long = numeric_long(clean)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [q for _, q in QUARTILES], accuracy).alias("_q"),
    )
    return _report(stats.select("*", *[F.col("_q")[i].alias(n) for i, (n, _) in enumerate(QUARTILES)]))


def pair_correlation(x: Column, y: Column) -> Column:
    """Pearson's r over rows where both are non-null; NULL for < 2 rows or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xd = F.when(both, x.cast("double"))
    yd = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd))


# Pairs reported by kpi_correlations: (output column, x, y).
KPI_PAIRS = [
    ("corr_clicks_impressions", "clicks", "impressions"),
    ("corr_clicks_roi", "clicks", "roi"),
    ("corr_impressions_roi", "impressions", "roi"),
    ("corr_conversionrate_roi", "conversion_rate", "roi"),
    ("corr_cost_roi", "acquisition_cost", "roi"),
    ("corr_engagement_roi", "engagement_score", "roi"),
]


def kpi_correlations(clean: DataFrame) -> DataFrame:
    """Six Pearson coefficients between KPIs and ROI, rounded to 4 places."""
    return clean.agg(
        *[F.round(pair_correlation(F.col(x), F.col(y)), 4).alias(name) for name, x, y in KPI_PAIRS]
    )


def pearson_from_moments(clean: DataFrame, x: str = "acquisition_cost", y: str = "roi") -> DataFrame:
    """Pearson's r of cost and ROI from raw sums, as a cross-check of the built-in coefficient.

    The sums are exact decimals and the numerator is formed as
    n·Σxy − Σx·Σy before any conversion to floating point, so the result stays
    accurate even when the correlation is close to zero.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    sums = clean.agg(
        F.count(xs).alias("n"),
        F.sum(xs).alias("sx"),
        F.sum(ys).alias("sy"),
        F.sum(xs * ys).alias("sxy"),
        F.sum(xs * xs).alias("sxx"),
        F.sum(ys * ys).alias("syy"),
    )
    n = F.col("n").cast("decimal(20,0)")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    dx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    dy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = num.cast("double") / (F.sqrt(dx.cast("double")) * F.sqrt(dy.cast("double")))
    return sums.select(
        F.when((F.col("n") >= 2) & (dx > 0) & (dy > 0), r).alias("corr_cost_roi_manual")
    )


# Columns of the heatmap correlation matrix, in display order.
MATRIX_COLUMNS = ["clicks", "impressions", "roi", "acquisition_cost", "ctr"]


def correlation_matrix(clean: DataFrame, columns: list[str] = MATRIX_COLUMNS) -> DataFrame:
    """All ordered pairs of `columns` with Pearson's r (25 rows for 5 columns), from one aggregation."""
    values = {c: (unrounded_ctr() if c == "ctr" else F.col(c).cast("double")) for c in columns}
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            if a == b:
                v = values[a]
                ok = (F.count(v) >= 2) & (F.stddev_samp(v) > 0)
                aggs.append(F.when(ok, F.lit(1.0)).alias(f"{a}__{b}"))
            else:
                aggs.append(pair_correlation(values[a], values[b]).alias(f"{a}__{b}"))
    one = clean.agg(*aggs)
    cells = []
    for a in columns:
        for b in columns:
            i, j = columns.index(a), columns.index(b)
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            cells.append(
                F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"), F.col(key).alias("correlation"))
            )
    return one.select(F.inline(F.array(*cells)))


def approx_distinct_companies(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null companies per channel."""
    return clean.groupBy("channel_used").agg(
        F.approx_count_distinct("company", rsd).cast("bigint").alias("approx_companies")
    )


def approx_heavy_companies(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies holding at least `share` of all campaigns, with their counts.

    A hash aggregation with map-side combine counts every company in one
    distributed pass with memory bounded per task, so the counts here are exact
    (within any error bound) and the hot company costs nothing extra.
    """
    counts = clean.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("approx_count") >= F.col("_total") * F.lit(share))
        .select("company", "approx_count")
    )


def approx_median_roi_by_channel(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median ROI per channel (rank error at most 1/accuracy of the group)."""
    return clean.groupBy("channel_used").agg(
        F.percentile_approx("roi", 0.5, accuracy).cast("decimal(8,4)").alias("median_roi")
    )


# Regressors of the ROI model, in coefficient order after the intercept.
ROI_MODEL_TERMS = ["acquisition_cost", "clicks", "impressions", "conversion_rate", "engagement_score"]


def roi_linear_model(clean: DataFrame, terms: list[str] = ROI_MODEL_TERMS) -> DataFrame:
    """Ordinary least squares of ROI on the given terms: (term, coefficient), intercept first.

    Spark ML's normal-equation solver aggregates XᵀX and Xᵀy in one distributed
    pass; only the small system is solved on the driver. The solver also reads
    its input for checks and a summary, so the model's columns are written first.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark = clean.sparkSession
    cols = ["roi", *terms]
    rows = written(clean.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(), "linear-model")
    data = VectorAssembler(inputCols=terms, outputCol="_features").transform(rows)
    model = LinearRegression(
        featuresCol="_features",
        labelCol="roi",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    ).fit(data)
    values = [("intercept", float(model.intercept))] + [
        (t, float(c)) for t, c in zip(terms, model.coefficients.toArray())
    ]
    return spark.createDataFrame(values, "term string, coefficient double")


# Features of the campaign segmentation, in vector order.
SEGMENT_FEATURES = ["acquisition_cost", "roi", "ctr", "engagement_score"]
#: K-means keeps its rows as objects, many times larger than in files, and every pass reads them again.
ROWS_PER_TASK = 250_000


def campaign_kmeans_segments(clean: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster campaigns into k performance segments on standardised cost, ROI, CTR and engagement.

    Campaigns lacking any feature get segment NULL. Returns campaign_id,
    segment and the four features.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = clean.select(
        "campaign_id",
        F.col("acquisition_cost").cast("double").alias("acquisition_cost"),
        F.col("roi").cast("double").alias("roi"),
        unrounded_ctr().alias("ctr"),
        F.col("engagement_score").cast("double").alias("engagement_score"),
    )
    complete = feats.dropna(subset=SEGMENT_FEATURES)
    scaling = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        ]
    ).fit(complete)
    scaled = scaling.transform(complete)
    means = KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter)
    model = means.fit(_dealt(scaled.select("campaign_id", "_features"), complete.count()))
    assigned = model.transform(scaled).withColumn("segment", F.col("segment").cast("int"))
    lacking = feats.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in SEGMENT_FEATURES)).withColumn("segment", F.lit(None).cast("int"))
    columns = ["campaign_id", "segment", *SEGMENT_FEATURES]
    return assigned.select(columns).unionByName(lacking.select(columns))


def _dealt(rows: DataFrame, count: int) -> DataFrame:
    """`rows` in partitions of about ROWS_PER_TASK, in an order that does not depend on files; few rows stay as they are."""
    partitions = -(-count // ROWS_PER_TASK)
    return rows.repartition(partitions, "campaign_id").sortWithinPartitions("campaign_id") if partitions > 1 else rows
