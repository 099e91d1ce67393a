"""Named queries over feature rows: scaling, k-means, silhouette, PCA and term reports.

Model inputs are the 49 numeric feature columns (all but five confidence and
fade columns), min-max scaled with training ranges. K-means runs with k=4,
seed 123, at most 20 iterations and tolerance 1e-4 unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.functions.split import split_label
from clusterkit.operators.clustering import adjusted_rand_index, best_of, fit_kmeans, multi_start
from clusterkit.operators.featurize import featurize
from clusterkit.operators.projection import covariance_matrix, fit_pca
from clusterkit.operators.scaling import FeatureRanges, assemble, select_model_inputs, train_rows
from clusterkit.operators.silhouette import mean_silhouette_value, silhouette_by_cluster
from clusterkit.operators.terms import (
    crosstab, term_drift, term_lift, term_split_counts, top_terms, top_terms_grid,
)
from clusterkit.operators.timbre import count_timbre_codes
from clusterkit.plans.clusters import cluster_and_project, cluster_features, scale_features
from clusterkit.plans.find_k import SWEEP_KS, cost_by_k, k_sweep, k_sweep_by_cluster
from clusterkit.plans.input_sets import TEXT_BLOCKS, cluster_with_text, compare_inputs
from clusterkit.plans.terms import predict_terms_job
from clusterkit.plans.years import estimate_years_job
from clusterkit.schema import KEY, MODEL_INPUTS, SPLIT_SET, TERMS, TEST_SET, TRAIN_SET
from clusterkit.session import work_path
from clusterkit.sources.tables import feature_rows, songs


def select_model_inputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filename and the 49 model inputs in table order."""
    return select_model_inputs(feature_rows(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filename, split and the 49 unscaled inputs packed into one ordered array."""
    rows = feature_rows(spark, data_dir)
    return rows.select(KEY, SPLIT_SET, assemble(rows))


def fit_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training minimum and maximum of each model input, by slot."""
    rows = feature_rows(spark, data_dir)
    return FeatureRanges.fit(train_rows(rows)).to_frame(spark)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's 49 inputs scaled with the training ranges."""
    _, scaled = scale_features(feature_rows(spark, data_dir))
    return scaled.select(KEY, SPLIT_SET, "scaled")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the four-cluster model, in scaled units, per cluster and slot."""
    _, scaled = scale_features(feature_rows(spark, data_dir))
    model = fit_kmeans(scaled.where(F.col(SPLIT_SET) == TRAIN_SET))
    return model.centres_frame(spark)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's nearest centre of the model fitted on train."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return fitted.rows.select(KEY, SPLIT_SET, "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows per cluster."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return (fitted.rows.groupBy(SPLIT_SET, "cluster")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def cluster_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and input, the mean of the unscaled input over the cluster's train rows."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    means = fitted.train.groupBy("cluster").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in MODEL_INPUTS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in MODEL_INPUTS)
    return means.select("cluster", F.expr(f"stack({len(MODEL_INPUTS)}, {stacked})")
                        .alias("feature", "mean"))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the test rows under the train fit; one cluster is an error."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    test = fitted.rows.where(F.col(SPLIT_SET) == TEST_SET)
    value = mean_silhouette_value(test, single_cluster="error")
    return spark.createDataFrame([(value,)], "silhouette double")


def silhouette_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the train rows: row count and mean silhouette."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return silhouette_by_cluster(fitted.train).select(
        F.col("cluster").cast("int"), F.col("n_rows").cast("long"), "silhouette")


def k_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train silhouette of a k-means fit for each k in the sweep list."""
    return k_sweep(feature_rows(spark, data_dir), SWEEP_KS)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cost of a k-means fit for each k in the sweep list."""
    return cost_by_k(feature_rows(spark, data_dir), SWEEP_KS)


def kmeans_multi_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cost of fits from seeds 123..127 and which one is kept."""
    _, scaled = scale_features(feature_rows(spark, data_dir))
    train = scaled.where(F.col(SPLIT_SET) == TRAIN_SET).persist()
    try:
        models = multi_start(train)
    finally:
        train.unpersist()
    chosen = best_of(models)
    rows = [(m.seed, m.training_cost, m is chosen) for m in models]
    schema = T.StructType([T.StructField("seed", T.IntegerType()),
                           T.StructField("training_cost", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def _pca_rows(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    fitted, comps = cluster_and_project(feature_rows(spark, data_dir), components=3)
    x = F.col("scaled")
    return fitted.train.select(KEY, *[comps.project(x, i).alias(f"pc{i + 1}") for i in range(k)],
                               F.col("cluster"))


def pca_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows projected on two components, with their cluster."""
    return _pca_rows(spark, data_dir, 2)


def pca_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows projected on three components, with their cluster."""
    return _pca_rows(spark, data_dir, 3)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance explained by each of the top three components."""
    _, scaled = scale_features(feature_rows(spark, data_dir))
    comps = fit_pca(scaled.where(F.col(SPLIT_SET) == TRAIN_SET), k=3)
    rows = [(i + 1, s) for i, s in enumerate(comps.variance_share)]
    return spark.createDataFrame(rows, "component int, variance_share double")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the top three components per model input."""
    _, scaled = scale_features(feature_rows(spark, data_dir))
    comps = fit_pca(scaled.where(F.col(SPLIT_SET) == TRAIN_SET), k=3)
    rows = [(i + 1, s, MODEL_INPUTS[s], float(v))
            for i, vec in enumerate(comps.vectors) for s, v in enumerate(vec)]
    return spark.createDataFrame(rows, "component int, slot int, feature string, loading double")


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of the 49 scaled inputs over train, per ordered pair of slots."""
    _, scaled = scale_features(feature_rows(spark, data_dir))
    cov = covariance_matrix(scaled.where(F.col(SPLIT_SET) == TRAIN_SET))
    d = cov.shape[0]
    rows = [(i, j, float(cov[i, j])) for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "slot_i int, slot_j int, covariance double")


def term_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows per term and cluster, one column per cluster, zero-filled."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return crosstab(fitted.train, 4)


def top_terms_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most frequent terms among each cluster's train rows."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return top_terms(fitted.train, 6)


def top_terms_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top six terms per cluster as a rank by cluster grid."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return top_terms_grid(spark, top_terms(fitted.train, 6), 4, 6)


def term_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per term overall and per split."""
    return term_split_counts(feature_rows(spark, data_dir))


def attach_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's cluster together with its term and PCA coordinates.

    Assignments, terms and coordinates are columns of the same rows, so pairing
    them needs no positional zip and no join that could multiply repeated keys.
    """
    fitted, comps = cluster_and_project(feature_rows(spark, data_dir), components=3)
    x = F.col("scaled")
    return fitted.train.select(KEY, TERMS, "cluster",
                               *[comps.project(x, i).alias(f"pc{i + 1}") for i in range(3)])


def term_lift_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and term of the train rows: rows and lift over the term's overall share."""
    fitted = cluster_features(feature_rows(spark, data_dir))
    return term_lift(fitted.train)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index of the train assignments of seeds 124..127 against seed 123.

    Values near 1 mean the four-cluster solution does not depend on the seed.
    """
    _, scaled = scale_features(feature_rows(spark, data_dir))
    train = scaled.where(F.col(SPLIT_SET) == TRAIN_SET)
    models = multi_start(train)
    labeled = train
    for i, m in enumerate(models):
        labeled = m.assign(labeled, output=f"_c{i}")
    parts = [adjusted_rand_index(labeled, "_c0", f"_c{i}")
             .select(F.lit(m.seed).cast("int").alias("seed"), "adjusted_rand_index")
             for i, m in enumerate(models) if i > 0]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silhouette_by_k_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k of the sweep and cluster: train rows and their mean silhouette."""
    return k_sweep_by_cluster(feature_rows(spark, data_dir), SWEEP_KS)


def predict_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's most probable term, learnt from the training songs' sound; the shares of
    test rows named right are written beside it."""
    return predict_terms_job(feature_rows(spark, data_dir), work_path(spark, "predicted-terms"))


def estimate_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's release year as its sound suggests; the errors on test rows are written beside it."""
    return estimate_years_job(feature_rows(spark, data_dir), work_path(spark, "estimated-years"))


def timbre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many timbre segments of each song lie nearest to each of 64 typical sounds."""
    rows = songs(spark, data_dir).where(F.col(KEY).isNotNull()).select(
        KEY, split_label(KEY, TRAIN_SET, TEST_SET).alias("split"), "segments_timbre")
    return count_timbre_codes(rows, F.col("split") == TRAIN_SET).select(
        KEY, "split", "code", "centre", F.col("n_segments").cast("long").alias("n_segments"))


def compare_input_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters and held-out silhouette of the same k-means over different model inputs."""
    return compare_inputs(feature_rows(spark, data_dir))


def cluster_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's top terms in the training and in the held-out songs, side by side."""
    return term_drift(cluster_features(feature_rows(spark, data_dir)).rows)


def cluster_songs_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs clustered by sound, artist, title and similar artists together."""
    rows = featurize(songs(spark, data_dir), carry=TEXT_BLOCKS)
    finite = rows.where(" AND ".join(f"abs(`{c}`) < double('Infinity')" for c in MODEL_INPUTS))
    _, clustered = cluster_with_text(finite, "split")
    return clustered.select(KEY, "split", "numbers", "text", "cluster")
