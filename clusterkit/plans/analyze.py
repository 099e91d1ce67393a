"""Cluster analysis job: one k-means fit on train, reported four ways.

From the training feature rows it fits k-means once (k=4 by default) and one PCA,
then reports the held-out silhouette, each training song's PCA coordinates and
cluster, the term by cluster counts and the top terms per cluster. Every report is
a distributed DataFrame; only model-sized values (ranges, centres, components)
are held on the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterkit.operators.silhouette import mean_silhouette_value
from clusterkit.operators.terms import crosstab, top_terms, top_terms_grid
from clusterkit.plans.clusters import ClusteredFeatures, cluster_and_project
from clusterkit.plans.find_k import SWEEP_KS, k_sweep
from clusterkit.schema import KEY, MODEL_INPUTS, SPLIT_SET, TEST_SET, TRAIN_SET
from clusterkit.sources.formats import read_feature_split, read_feature_splits, write_report


@dataclass
class Analysis:
    fitted: ClusteredFeatures
    coordinates: DataFrame
    test_silhouette: DataFrame
    crosstab: DataFrame
    top_terms: DataFrame
    grid: DataFrame


def analyze(features: DataFrame, k: int = 4, seed: int = 123, n_top: int = 6,
            inputs: list[str] = MODEL_INPUTS) -> Analysis:
    fitted, comps = cluster_and_project(features, k=k, seed=seed, components=3, inputs=inputs)
    train = fitted.train
    x = F.col("scaled")
    coords = train.select(KEY, *[comps.project(x, i).alias(f"pc{i + 1}") for i in range(3)],
                          F.col("cluster"))
    test = fitted.rows.where(F.col(SPLIT_SET) == TEST_SET)
    top = top_terms(train, n_top)
    return Analysis(
        fitted=fitted,
        coordinates=coords,
        test_silhouette=features.sparkSession.createDataFrame(
            [(mean_silhouette_value(test, single_cluster="error"),)], "silhouette double"),
        crosstab=crosstab(train, k),
        top_terms=top,
        grid=top_terms_grid(features.sparkSession, top, k, n_top),
    )


def write_analysis(result: Analysis, output: str) -> None:
    """Write the four reports under ``output`` as sorted headed CSV, the coordinates in
    several files and each other report in one.

    The writes are independent jobs and are submitted together.
    """
    root = output.rstrip("/")
    reports = [
        (result.test_silhouette, f"{root}/test_silhouette", ["silhouette"], True),
        (result.coordinates, f"{root}/coordinates", [KEY, "pc1", "pc2", "pc3"], False),
        (result.crosstab, f"{root}/term_cluster", ["term"], True),
        (result.grid, f"{root}/top_terms", ["rank"], True),
    ]
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        write = inheritable_thread_target(result.coordinates.sparkSession)(write_report)
        for done in [pool.submit(write, *r) for r in reports]:
            done.result()


def analyze_job(spark: SparkSession, feature_root: str, output: str, k: int = 4) -> Analysis:
    """Entry point: feature folder (trainSet/testSet CSV) in, reports out."""
    result = analyze(read_feature_splits(spark, feature_root), k=k)
    write_analysis(result, output)
    return result


def find_k_job(spark: SparkSession, feature_root: str, output: str) -> DataFrame:
    """Entry point: train split in, one headed CSV of (k, silhouette) out."""
    train = read_feature_split(spark, feature_root, TRAIN_SET).withColumn(SPLIT_SET,
                                                                         F.lit(TRAIN_SET))
    sweep = k_sweep(train, SWEEP_KS)
    write_report(sweep, output, ["k"])
    return sweep
