"""K-means on scaled feature vectors, with stable cluster numbering.

Fitting and assignment use MLlib's distributed k-means (k-means|| initialization,
Lloyd iterations as Spark jobs, nearest-centre search in compiled JVM code). The
fitted centres are model-sized (k x d doubles).

Cluster ids are renumbered by each cluster's smallest training key, so an id does
not depend on MLlib's internal ordering: one aggregation over the training rows
finds each cluster's smallest key, and a k-entry lookup maps MLlib's index to the
new id. Clusters that no training row falls in are numbered last.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.schema import KEY

PREDICTION = "_kmeans_index"


def squared_distance(x: Column, centre: list[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed point."""
    point = F.array(*[F.lit(float(v)) for v in centre])
    diffs = F.zip_with(x, point, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, v: s + v)


@dataclass(frozen=True)
class ClusterModel:
    """A fitted k-means model with centres ordered by cluster id.

    ``order[i]`` is the MLlib index of cluster i; ``train_sizes[i]`` the number of
    training rows nearest to it.
    """

    centres: tuple[tuple[float, ...], ...]
    train_sizes: tuple[int, ...]
    training_cost: float
    seed: int
    model: KMeansModel
    order: tuple[int, ...]

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def non_empty(self) -> list[int]:
        return [i for i, n in enumerate(self.train_sizes) if n > 0]

    def cluster_of(self, index: Column) -> Column:
        """Map MLlib's centre index to the cluster id."""
        new_id = [0] * len(self.order)
        for cid, idx in enumerate(self.order):
            new_id[idx] = cid
        return F.element_at(F.array(*[F.lit(i) for i in new_id]), index + 1).cast("int")

    def assign(self, df: DataFrame, vector: str = "features", output: str = "cluster"
               ) -> DataFrame:
        """Add ``output``: the id of the centre nearest to ``vector``."""
        self.model.setFeaturesCol(vector).setPredictionCol(PREDICTION)
        scored = self.model.transform(df)
        return scored.withColumn(output, self.cluster_of(F.col(PREDICTION))).drop(PREDICTION)

    def centres_frame(self, spark: SparkSession, only_non_empty: bool = True) -> DataFrame:
        ids = self.non_empty if only_non_empty else range(self.k)
        rows = [(i, s, float(v)) for i in ids for s, v in enumerate(self.centres[i])]
        schema = T.StructType([
            T.StructField("cluster", T.IntegerType()), T.StructField("slot", T.IntegerType()),
            T.StructField("centre", T.DoubleType()),
        ])
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the MLlib model and the id order under ``path``."""
        self.model.write().overwrite().save(f"{path}/kmeans")
        rows = [(cid, idx, n) for cid, (idx, n) in enumerate(zip(self.order, self.train_sizes))]
        spark.createDataFrame(rows, "cluster int, kmeans_index int, train_rows long") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/order")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        model = KMeansModel.load(f"{path}/kmeans")
        rows = sorted(spark.read.parquet(f"{path}/order").collect(), key=lambda r: r["cluster"])
        raw = [list(map(float, c)) for c in model.clusterCenters()]
        order = tuple(r["kmeans_index"] for r in rows)
        return cls(tuple(tuple(raw[i]) for i in order), tuple(r["train_rows"] for r in rows),
                   float("nan"), -1, model, order)


def fit_kmeans(train: DataFrame, k: int = 4, seed: int = 123, max_iter: int = 20,
               tol: float = 1e-4, vector: str = "features", key: str = KEY) -> ClusterModel:
    """Fit Euclidean k-means on ``vector`` and renumber clusters by smallest key.

    MLlib gets ``train`` itself, so that it sees whether the caller has persisted it and then
    keeps no copy of the vectors of its own.
    """
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=vector,
                   predictionCol=PREDICTION, distanceMeasure="euclidean").fit(train)
    raw = [list(map(float, c)) for c in model.clusterCenters()]
    cost = float(model.summary.trainingCost)
    stats = (model.transform(train.select(key, vector))
             .groupBy(PREDICTION).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
             .collect())
    by_index = {r[PREDICTION]: (r["_first"], r["_n"]) for r in stats}
    used = sorted(by_index, key=lambda i: (by_index[i][0] is None, by_index[i][0] or "", i))
    order = used + [i for i in range(len(raw)) if i not in by_index]
    return ClusterModel(
        centres=tuple(tuple(raw[i]) for i in order),
        train_sizes=tuple(int(by_index[i][1]) if i in by_index else 0 for i in order),
        training_cost=cost,
        seed=seed,
        model=model,
        order=tuple(order),
    )


def multi_start(train: DataFrame, k: int = 4, seeds: tuple[int, ...] = (123, 124, 125, 126, 127),
                parallelism: int = 4, **kwargs) -> list[ClusterModel]:
    """One fit per seed, submitted concurrently; results keep the order of ``seeds``.

    The caller keeps the lowest cost, ties to the lower seed (``best_of``).
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fit = inheritable_thread_target(train.sparkSession)(
            lambda s: fit_kmeans(train, k=k, seed=s, **kwargs))
        return list(pool.map(fit, seeds))


def best_of(models: list[ClusterModel]) -> ClusterModel:
    return min(models, key=lambda m: (m.training_cost, m.seed))


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index between two labelings of the same rows, as a one-row frame.

    Computed from the contingency table of label pairs (at most k x k cells after
    one partial aggregation), never from pairs of rows. Each cell carries its row
    and column totals from windows over that small table, and a marginal sum over
    labels is taken over cells as C(n_a, 2) * n / n_a. Two identical single-cluster
    labelings score 1.
    """
    def pairs(c):
        return c * (c - 1) / 2.0

    cells = (df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_na", F.sum("n").over(Window.partitionBy(a)))
             .withColumn("_nb", F.sum("n").over(Window.partitionBy(b))))
    n = F.col("n")
    totals = cells.agg(
        F.sum(pairs(n)).alias("index"), F.sum(n).alias("total"),
        F.sum(pairs(F.col("_na")) * n / F.col("_na")).alias("sum_a"),
        F.sum(pairs(F.col("_nb")) * n / F.col("_nb")).alias("sum_b"))
    expected = F.col("sum_a") * F.col("sum_b") / pairs(F.col("total"))
    maximum = (F.col("sum_a") + F.col("sum_b")) / 2.0
    ari = F.when(maximum == expected, F.lit(1.0)).otherwise(
        (F.col("index") - expected) / (maximum - expected))
    return totals.select(ari.alias("adjusted_rand_index"))
