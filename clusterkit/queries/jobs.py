"""Named queries that run whole jobs or file round trips and return their main result.

Outputs go to fresh folders under the session's checkpoint folder, and each query
returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterkit.operators.featurize import featurize
from clusterkit.operators.terms import top_terms
from clusterkit.plans.analyze import analyze, write_analysis
from clusterkit.plans.clusters import cluster_features
from clusterkit.plans.find_k import SWEEP_KS, k_sweep
from clusterkit.schema import FEATURE_COLUMNS, KEY, SPLIT_SET, TRAIN_SET
from clusterkit.operators.scaling import with_scaled
from clusterkit.session import checkpoint_root, work_path
from clusterkit.sources.formats import (
    read_feature_parquet, read_feature_splits, read_report, read_songs_json,
    write_feature_parquet, write_feature_splits, write_report, write_songs_json,
)
from clusterkit.sources.tables import feature_rows, songs


def analyze_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters on train, write the four reports, return the coordinates report."""
    result = analyze(feature_rows(spark, data_dir), k=4)
    out = work_path(spark, "analysis")
    write_analysis(result, out)
    return read_report(spark, f"{out}/coordinates",
                       f"{KEY} string, pc1 double, pc2 double, pc3 double, cluster int")


def find_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train silhouette for each k of the sweep, written as one headed CSV and read back."""
    train = feature_rows(spark, data_dir).where(F.col(SPLIT_SET) == TRAIN_SET)
    sweep = k_sweep(train, SWEEP_KS)
    out = work_path(spark, "k-index")
    write_report(sweep, out, ["k"])
    return read_report(spark, out).select(F.col("k").cast("int"),
                                          F.col("silhouette").cast("double"))


def term_clusters_from_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which six terms dominate each of four k-means clusters of training songs."""
    checkpoint_root(spark)
    features = featurize(songs(spark, data_dir), split_column=SPLIT_SET).checkpoint(eager=True)
    fitted = cluster_features(features, k=4)
    return top_terms(fitted.train, 6)


def assign_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize the songs table and assign each row to the model fitted on feature rows."""
    fitted = cluster_features(feature_rows(spark, data_dir), k=4, seed=123)
    new = featurize(songs(spark, data_dir), split_column=SPLIT_SET)
    scaled = with_scaled(new, fitted.ranges, "scaled", vector="features")
    return fitted.model.assign(scaled).select(KEY, "cluster")


def write_songs_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs table written as gzip JSON lines and read back under its schema."""
    out = work_path(spark, "songs-json")
    write_songs_json(songs(spark, data_dir), out)
    return read_songs_json(spark, out)


def write_feature_splits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows written as trainSet/testSet headed CSV and read back with split_set."""
    out = work_path(spark, "feature-csv")
    write_feature_splits(feature_rows(spark, data_dir), out)
    return read_feature_splits(spark, out).select(*FEATURE_COLUMNS, SPLIT_SET)


def write_feature_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows written as Parquet partitioned by split_set and read back."""
    out = work_path(spark, "feature-parquet")
    write_feature_parquet(feature_rows(spark, data_dir), out)
    return read_feature_parquet(spark, out).select(*FEATURE_COLUMNS, SPLIT_SET)


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster reports as sorted headed CSV; list them with row counts."""
    result = analyze(feature_rows(spark, data_dir), k=4)
    out = work_path(spark, "reports")
    write_analysis(result, out)
    parts = [read_report(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("report"), F.lit(f"{out}/{name}").alias("path"),
                     "n_rows")
             for name in ("test_silhouette", "coordinates", "term_cluster", "top_terms")]
    listing = parts[0]
    for p in parts[1:]:
        listing = listing.unionByName(p)
    return listing
