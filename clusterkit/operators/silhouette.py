"""Silhouette under squared Euclidean distance, without pairwise distances.

For a row x and a cluster C with n rows, sum vector S and sum of squared norms Q,
the mean squared distance from x to C's rows is |x|^2 - 2 x.S/n + Q/n. One
aggregation per cluster (k x (d + 2) numbers) therefore gives every row's
silhouette in a single further pass: a is the mean to its own cluster times
n/(n-1) (leaving the row itself out), b the least mean to another cluster, and
s = (b - a) / max(a, b), 0 for a singleton. This is the same estimator MLlib's
ClusteringEvaluator uses, but it also yields per-row and per-cluster values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mean_distances(x: Column, means: list[list[float]], norms: list[float]) -> Column:
    """Mean squared distances of an array column to clusters with these mean vectors and mean squared
    norms. Arrays that are null, hold nulls or have another length get nulls."""
    centres, squares = np.array(means, float), np.array(norms, float)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def distances(arrays: pa.Array) -> pa.Array:
        known = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == centres.shape[1]
        points = arrays.filter(pa.array(known)).flatten()
        whole = points.is_valid().to_numpy(zero_copy_only=False).reshape(-1, centres.shape[1]).all(axis=1)
        points = points.to_numpy(zero_copy_only=False).astype(float).reshape(-1, centres.shape[1])
        known[known] = whole
        out = np.zeros((len(arrays), len(centres)))
        points = points[whole]
        out[known] = (points * points).sum(axis=1)[:, None] - 2.0 * (points @ centres.T) + squares
        return pa.ListArray.from_arrays(pa.array(np.arange(len(arrays) + 1) * len(centres), pa.int32()),
                                        pa.array(out.ravel(), mask=np.repeat(~known, len(centres))))
    return distances(x)


def cluster_stats(df: DataFrame, array: str, cluster: str, width: int) -> dict[int, tuple]:
    """Per cluster: row count, mean vector and mean squared norm."""
    x = F.col(array)
    aggs = [F.count(F.lit(1)).alias("_n"),
            F.sum(F.aggregate(x, F.lit(0.0).cast("double"), lambda s, v: s + v * v)).alias("_q")]
    aggs += [F.sum(F.get(x, F.lit(i))).alias(f"_s{i}") for i in range(width)]
    out = {}
    for r in df.groupBy(cluster).agg(*aggs).collect():
        n = int(r["_n"])
        out[int(r[cluster])] = (n, [r[f"_s{i}"] / n for i in range(width)], r["_q"] / n)
    return out


def with_silhouette(df: DataFrame, array: str = "scaled", cluster: str = "cluster",
                    width: int = 49, output: str = "silhouette",
                    single_cluster: str = "null") -> DataFrame:
    """Add each row's silhouette.

    With a single non-empty cluster the silhouette is undefined: ``single_cluster``
    chooses between NULL ("null") and raising an error ("error").
    """
    stats = cluster_stats(df, array, cluster, width)
    if len(stats) < 2:
        if single_cluster == "error":
            raise ValueError("silhouette needs at least two non-empty clusters")
        return df.withColumn(output, F.lit(None).cast("double"))
    ids = sorted(stats)
    with_d = df.withColumn("_d", mean_distances(F.col(array), [stats[cid][1] for cid in ids],
                                                [stats[cid][2] for cid in ids]))
    pos = F.array_position(F.array(*[F.lit(cid) for cid in ids]), F.col(cluster)).cast("int")
    own_n = F.element_at(F.array(*[F.lit(stats[cid][0]) for cid in ids]), pos).cast("double")
    a = F.element_at(F.col("_d"), pos) * own_n / (own_n - 1.0)
    others = F.filter(F.transform(F.col("_d"), lambda v, i: F.when(i != pos - 1, v)),
                      lambda v: v.isNotNull())
    b = F.array_min(others)
    s = (F.when(own_n <= 1, 0.0)
         .when(a < b, 1.0 - a / b)
         .when(a > b, b / a - 1.0)
         .otherwise(0.0))
    return with_d.withColumn(output, s.cast("double")).drop("_d")


def mean_silhouette(df: DataFrame, array: str = "scaled", cluster: str = "cluster",
                    width: int = 49, single_cluster: str = "null") -> DataFrame:
    """One-row frame with the mean silhouette over all rows."""
    scored = with_silhouette(df, array, cluster, width, single_cluster=single_cluster)
    return scored.agg(F.avg("silhouette").alias("silhouette"))


def mean_silhouette_value(df: DataFrame, vector: str = "features", cluster: str = "cluster",
                          single_cluster: str = "null") -> float | None:
    """Mean silhouette computed by MLlib's evaluator from per-cluster statistics.

    The evaluator runs the same estimator as ``with_silhouette`` in compiled JVM
    code; with one non-empty cluster the result is None or an error.
    """
    evaluator = ClusteringEvaluator(featuresCol=vector, predictionCol=cluster,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    try:
        return float(evaluator.evaluate(df.withColumn(cluster, F.col(cluster).cast("double"))))
    except Exception as exc:
        # The evaluator itself rejects a single non-empty cluster; no extra pass is
        # spent counting clusters beforehand.
        if "Number of clusters must be greater than one" not in str(exc):
            raise
    if single_cluster == "error":
        raise ValueError("silhouette needs at least two non-empty clusters")
    return None


def silhouette_by_cluster(df: DataFrame, array: str = "scaled", cluster: str = "cluster",
                          width: int = 49) -> DataFrame:
    """Per non-empty cluster: row count and mean silhouette."""
    scored = with_silhouette(df, array, cluster, width)
    return scored.groupBy(cluster).agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.avg("silhouette").alias("silhouette"))
