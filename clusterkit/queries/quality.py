"""Named queries that profile the songs and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterkit.operators.approx import approx_distinct, approx_quantiles, frequent_terms
from clusterkit.operators.quality import column_profile, dedupe, duplicate_keys, loss_causes, split_valid
from clusterkit.schema import MODEL_INPUTS, SONGS_COLUMNS
from clusterkit.session import work_path
from clusterkit.sources.formats import write_songs_json
from clusterkit.sources.tables import feature_rows, songs


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per songs-table column: NULL, NaN, zero and empty counts."""
    return column_profile(songs(spark, data_dir))


def explain_lost_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many songs each combination of causes keeps out of the feature table."""
    return loss_causes(songs(spark, data_dir))


def dedupe_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs table with exact repeated rows collapsed to one copy."""
    return dedupe(songs(spark, data_dir)).select(*SONGS_COLUMNS)


def duplicate_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filenames held by several rows, with row and distinct-version counts."""
    return duplicate_keys(songs(spark, data_dir))


def validate_song_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with structural defects and their codes; clean rows are written to a songs folder."""
    clean, bad = split_valid(songs(spark, data_dir))
    out = work_path(spark, "validated")
    write_songs_json(clean, f"{out}/songs")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists, songs, files and audio checksums."""
    return approx_distinct(songs(spark, data_dir),
                           ["artist_id", "song_id", "filename", "audio_md5"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 1st, 25th, 50th, 75th and 99th percentiles of each model input."""
    return approx_quantiles(feature_rows(spark, data_dir), MODEL_INPUTS,
                            (0.01, 0.25, 0.5, 0.75, 0.99))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist terms listed by at least 1% of songs, with their counts."""
    return frequent_terms(songs(spark, data_dir), 0.01)
