"""Shared modelling steps: scale feature rows with train ranges, fit k-means, assign.

Every cluster report starts the same way, so the steps live here once: learn the
49 input ranges on training rows, scale every row with them, fit k-means on the
scaled training vectors and attach each row's nearest centre.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from clusterkit.operators.clustering import ClusterModel, fit_kmeans
from clusterkit.operators.projection import Components, fit_pca
from clusterkit.operators.scaling import FeatureRanges, train_rows, with_scaled
from clusterkit.schema import KEY, MODEL_INPUTS, SPLIT_SET, TRAIN_SET


@dataclass
class ClusteredFeatures:
    ranges: FeatureRanges
    model: ClusterModel
    rows: DataFrame
    """All input rows with ``scaled`` (array), ``features`` (vector) and ``cluster``."""

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col(SPLIT_SET) == TRAIN_SET)


def scale_features(features: DataFrame, inputs: list[str] = MODEL_INPUTS
                   ) -> tuple[FeatureRanges, DataFrame]:
    """Learn ranges on the training rows and scale every row with them."""
    ranges = FeatureRanges.fit(train_rows(features), inputs)
    return ranges, with_scaled(features, ranges, "scaled", vector="features")


def cluster_features(features: DataFrame, k: int = 4, seed: int = 123, max_iter: int = 20,
                     tol: float = 1e-4, inputs: list[str] = MODEL_INPUTS) -> ClusteredFeatures:
    """Scale, fit k-means on the training rows and assign every row to its nearest centre."""
    ranges, scaled = scale_features(features, inputs)
    train = scaled.where(F.col(SPLIT_SET) == TRAIN_SET)
    model = fit_kmeans(train, k=k, seed=seed, max_iter=max_iter, tol=tol)
    rows = model.assign(scaled)
    return ClusteredFeatures(ranges, model, rows)


def cluster_and_project(features: DataFrame, k: int = 4, seed: int = 123,
                        components: int = 3, inputs: list[str] = MODEL_INPUTS
                        ) -> tuple[ClusteredFeatures, Components]:
    """``cluster_features`` plus the top principal components of the scaled train rows.

    The k-means and PCA fits read the same scaled training rows but do not depend
    on each other, so they are submitted together. Both pass over the rows several
    times, so their vectors are persisted until both are done.
    """
    ranges, scaled = scale_features(features, inputs)
    train = (scaled.where(F.col(SPLIT_SET) == TRAIN_SET).select(KEY, "features")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train.count()  # Fills the store, so that the fits do not both scale the rows.
        with ThreadPoolExecutor(max_workers=2) as pool:
            inherit = inheritable_thread_target(train.sparkSession)
            model_future = pool.submit(inherit(fit_kmeans), train, k, seed)
            pca_future = pool.submit(inherit(fit_pca), train, components)
            model, comps = model_future.result(), pca_future.result()
    finally:
        train.unpersist()
    return ClusteredFeatures(ranges, model, model.assign(scaled)), comps
