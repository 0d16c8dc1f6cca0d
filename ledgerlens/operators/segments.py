"""Behavioural segments of customers by k-means over standardised ledger features.

Features are log-scaled activity measures and recency, standardised to mean
0 and population standard deviation 1 (a constant feature becomes 0). Spark
ML's k-means gives the starting centroids; Lloyd steps then run as plain
DataFrame passes until no customer changes segment, so the result is an
exact fixed point: every segment is the mean of its members and every
customer sits in a segment with the nearest centroid. Each pass moves only
the k centroids (k x 5 numbers) through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("f_frequency", "f_recent", "f_credits", "f_debits", "f_recency")
SEGMENTS = 5
MAX_STEPS = 2000


def segment_features(summary: DataFrame) -> DataFrame:
    """Standardised features of customers with an id and a recency."""
    base = summary.where(F.col("customer_id").isNotNull() & F.col("recency_days").isNotNull()).select(
        "customer_id",
        F.log1p(F.col("txn_count_life").cast("double")).alias("f_frequency"),
        F.log1p(F.col("txn_count_d28").cast("double")).alias("f_recent"),
        F.log1p(F.col("credits_life").cast("double")).alias("f_credits"),
        F.log1p(-F.col("debits_life").cast("double")).alias("f_debits"),
        F.col("recency_days").cast("double").alias("f_recency"),
    )
    # Ten numbers (mean and deviation per feature) come back to the driver.
    stats = base.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]
    ).first()
    cols = []
    for c in FEATURES:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(float(mean))) / F.lit(float(sd))).alias(c))
    return base.select("customer_id", *cols)


def _nearest(centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid (squared Euclidean distance, lowest index on ties)."""
    dists = []
    for i, cen in enumerate(centroids):
        d = sum(((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(FEATURES, cen)), F.lit(0.0))
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.least(*dists).getField("i")


def _initial_centroids(features: DataFrame, k: int, seed: int) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def _step(features: DataFrame, prev: list[list[float]], cur: list[list[float]]):
    """One pass: means of the assignment to ``cur`` and how many customers moved since ``prev``."""
    assigned = features.select(
        *FEATURES, _nearest(prev).alias("a_prev"), _nearest(cur).alias("a_cur")
    )
    rows = assigned.groupBy("a_cur").agg(
        *[F.avg(f).alias(f) for f in FEATURES],
        F.count(F.when(F.col("a_prev") != F.col("a_cur"), F.lit(1))).alias("moved"),
    ).collect()
    means = {int(r["a_cur"]): [float(r[f]) for f in FEATURES] for r in rows}
    return means, sum(int(r["moved"]) for r in rows)


def _refill(features: DataFrame, centroids: list[list[float]], means: dict[int, list[float]]) -> list[list[float]]:
    """Restart empty segments at the customers farthest from their nearest centroid."""
    missing = [i for i in range(len(centroids)) if i not in means]
    if not missing:
        return [means[i] for i in range(len(centroids))]
    dists = [sum(((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(FEATURES, c)), F.lit(0.0)) for c in centroids]
    far = (
        features.withColumn("_d", F.least(*dists))
        .orderBy(F.col("_d").desc())
        .limit(len(missing))
        .select(*FEATURES)
        .collect()
    )
    spare = iter([[float(r[f]) for f in FEATURES] for r in far])
    return [means[i] if i in means else next(spare) for i in range(len(centroids))]


def customer_segments(spark: SparkSession, summary: DataFrame, k: int = SEGMENTS, seed: int = 7,
                      max_steps: int = MAX_STEPS) -> DataFrame:
    """Segment 0..k-1 per customer with its standardised features, at a k-means fixed point.

    Iterates until one pass moves no customer: then the assignment to the
    current centroids equals the previous one, whose means those centroids
    are. If that takes more than ``max_steps`` passes, it raises an error.
    """
    features = segment_features(summary).persist()
    prev = _initial_centroids(features, k, seed)
    means, _ = _step(features, prev, prev)
    cur = _refill(features, prev, means)
    for _ in range(max_steps):
        means, moved = _step(features, prev, cur)
        if moved == 0 and len(means) == len(cur):
            break
        prev, cur = cur, _refill(features, cur, means)
    else:
        raise RuntimeError(f"customers still change segment after {max_steps} passes")
    result = features.withColumn("segment", _nearest(cur).cast("int"))
    return result.select("customer_id", "segment", *FEATURES)
