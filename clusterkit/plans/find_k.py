"""Choosing k: silhouette and training cost of k-means fits over a list of k.

The scaled training vectors are persisted once for the whole sweep and released
at the end; each fit, assignment and silhouette is a distributed pass over them.
Only per-k numbers reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from clusterkit.operators.clustering import fit_kmeans
from clusterkit.operators.silhouette import mean_silhouette_value, silhouette_by_cluster
from clusterkit.plans.clusters import scale_features
from clusterkit.schema import KEY, MODEL_INPUTS, SPLIT_SET, TRAIN_SET

# The values of k the sweep fits.
SWEEP_KS = (3, 4, 5, 6, 7, 8, 9, 10, 15, 20, 30)


def _sweep(features: DataFrame, ks, seed: int, score: bool, parallelism: int,
           inputs: list[str]) -> list[tuple]:
    _, scaled = scale_features(features, inputs)
    train = (scaled.where(F.col(SPLIT_SET) == TRAIN_SET).select(KEY, "features")
             .persist(StorageLevel.MEMORY_AND_DISK))

    def one(k: int) -> tuple:
        model = fit_kmeans(train, k=k, seed=seed)
        value = mean_silhouette_value(model.assign(train)) if score else model.training_cost
        return int(k), None if value is None else float(value)

    try:
        # Fits are independent Spark jobs; submitting a few at once keeps the cluster
        # busy while each fit waits on its per-iteration jobs, as MLlib's own model
        # selection does with its ``parallelism`` setting.
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(inheritable_thread_target(train.sparkSession)(one), ks))
    finally:
        train.unpersist()


def k_sweep(features: DataFrame, ks=SWEEP_KS, seed: int = 123, parallelism: int = 4,
            inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """(k, silhouette) of the training rows under a fit for each k; NULL for one cluster."""
    rows = _sweep(features, ks, seed, score=True, parallelism=parallelism, inputs=inputs)
    return features.sparkSession.createDataFrame(rows, "k int, silhouette double")


def cost_by_k(features: DataFrame, ks=SWEEP_KS, seed: int = 123, parallelism: int = 4,
              inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """(k, training_cost): squared distance of train rows to their nearest centre, summed."""
    rows = _sweep(features, ks, seed, score=False, parallelism=parallelism, inputs=inputs)
    return features.sparkSession.createDataFrame(rows, "k int, training_cost double")


def k_sweep_by_cluster(features: DataFrame, ks=SWEEP_KS, seed: int = 123,
                       parallelism: int = 4) -> DataFrame:
    """(k, cluster, n_rows, silhouette) of the training rows for each k of the sweep.

    Shows which clusters a larger k splits off and how well each holds together;
    the n_rows-weighted mean over a k's clusters is that k's sweep silhouette.
    """
    _, scaled = scale_features(features)
    train = (scaled.where(F.col(SPLIT_SET) == TRAIN_SET).select(KEY, "features")
             .persist(StorageLevel.MEMORY_AND_DISK))

    def one(k: int) -> list[tuple]:
        model = fit_kmeans(train, k=k, seed=seed)
        assigned = model.assign(train).select("cluster", vector_to_array("features").alias("scaled"))
        rows = silhouette_by_cluster(assigned).collect()
        return [(int(k), int(r["cluster"]), int(r["n_rows"]), r["silhouette"]) for r in rows]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            target = inheritable_thread_target(train.sparkSession)(one)
            rows = [row for part in pool.map(target, ks) for row in part]
    finally:
        train.unpersist()
    return features.sparkSession.createDataFrame(
        rows, "k int, cluster int, n_rows bigint, silhouette double")
