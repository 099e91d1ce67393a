"""Named queries over the songs table: selection, cleaning and featurization.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterkit.functions.arrays import pick_term
from clusterkit.functions.split import split_label
from clusterkit.operators import featurize as fz
from clusterkit.schema import KEY, PITCH_MEANS, SCALARS, SONGS_COLUMNS, TERMS, TIMBRE_MEANS
from clusterkit.sources.tables import songs


def conform_songs_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs table bound by name to the declared 55 columns, order and types."""
    return songs(spark, data_dir)


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 columns featurization reads, every row kept."""
    return fz.select_feature_columns(songs(spark, data_dir))


def filter_nonzero_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose artist hotness is not 0, -0.0 or NULL."""
    return fz.filter_nonzero(songs(spark, data_dir)).select(*SONGS_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and 14 scalars, for rows with no NULL or NaN among them."""
    cols = [KEY, *SCALARS]
    return fz.drop_incomplete(songs(spark, data_dir).select(*cols), cols)


def pick_second_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's second artist term, NULL when there are fewer than two."""
    return songs(spark, data_dir).select(KEY, pick_term(TERMS, 1).alias(TERMS))


def series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, the mean of each of the eight series."""
    return songs(spark, data_dir).select(KEY, *fz.series_means())


def series_stds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, the population standard deviation of each of the eight series."""
    return songs(spark, data_dir).select(KEY, *fz.series_stds())


def matrix_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, the 12 timbre and 12 pitch column means."""
    return fz.matrix_column_means(songs(spark, data_dir))


def explode_timbre_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per timbre segment with its first twelve values as columns."""
    return fz.explode_matrix(songs(spark, data_dir), "segments_timbre", "timbre")


def pooled_matrix_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timbre and pitch column means pooled over all rows sharing a filename."""
    pooled = fz.pooled_matrix_means(songs(spark, data_dir))
    return pooled.select(KEY, *TIMBRE_MEANS, *PITCH_MEANS)


def preview_first_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled timbre means of the smallest filename having a timbre segment."""
    return fz.first_song_timbre_means(songs(spark, data_dir)).select(KEY, *TIMBRE_MEANS)


def drop_raw_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotness-filtered rows with arrays summarized into 48 columns and dropped."""
    return fz.summarize_songs(fz.filter_nonzero(songs(spark, data_dir)))


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, timbre, pitch and series blocks inner-joined on filename."""
    return fz.join_feature_blocks(songs(spark, data_dir))


def featurize_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feature rows with their hash-based train/test split."""
    return fz.featurize(songs(spark, data_dir), split_column="split")


def count_clean_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows featurization keeps."""
    return fz.featurize(songs(spark, data_dir)).agg(F.count(F.lit(1)).alias("n_rows"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' for each row by the hash of its filename."""
    rows = songs(spark, data_dir).where(F.col(KEY).isNotNull())
    return rows.select(KEY, split_label(KEY, "train", "test").alias("split"))


def split_train_test_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random 80/20 split; sides may change with partitioning."""
    rows = songs(spark, data_dir).where(F.col(KEY).isNotNull()).select(KEY)
    train, test = rows.randomSplit([0.8, 0.2], seed=123)
    return (train.select(KEY, F.lit("train").alias("split"))
            .unionByName(test.select(KEY, F.lit("test").alias("split"))))
