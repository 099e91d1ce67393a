"""Named queries over the song-file listing: scanning, decoding, extraction, merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.functions.text import path_basename
from clusterkit.plans.extract import extract, merge_songs
from clusterkit.plans.featurize import files_to_features as files_to_features_plan
from clusterkit.schema import FEATURE_SOURCE_COLUMNS, SONGS_COLUMNS, SONGS_FIELDS
from clusterkit.session import work_path
from clusterkit.sources.formats import read_songs_json
from clusterkit.sources.songfile import decode_song_files, decoded_songs, quarantined, song_file_rows
from clusterkit.sources.tables import song_files

TEXT_FIELDS = [n for n, t in SONGS_FIELDS
               if isinstance(t, T.StringType)
               or (isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StringType))]
NUMERIC_FIELDS = [n for n, _ in SONGS_FIELDS if n not in TEXT_FIELDS]


def file_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's path and its row key: the text after the last '/'."""
    return song_files(spark, data_dir).select("path", path_basename("path").alias("filename"))


def scan_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '.h5' files of the listing with path, time and length; content is not read."""
    return song_file_rows(song_files(spark, data_dir)).select(
        "path", "modification_time", "length")


def decode_song_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed 55-column row per decodable '.h5' file."""
    return decoded_songs(decode_song_files(song_files(spark, data_dir)))


def decode_utf8_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path plus every text field and text list of each decodable file, as strict UTF-8."""
    decoded = decode_song_files(song_files(spark, data_dir), ["filename"] + TEXT_FIELDS[1:])
    return decoded.where(F.col("reason").isNull()).drop("reason")


def cast_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, filename and every numeric scalar and list of each decodable file, typed."""
    decoded = decode_song_files(song_files(spark, data_dir), ["filename"] + NUMERIC_FIELDS)
    return decoded.where(F.col("reason").isNull()).drop("reason")


def extract_feature_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the 26 columns featurization needs, from each decodable file."""
    return decoded_songs(decode_song_files(song_files(spark, data_dir), FEATURE_SOURCE_COLUMNS),
                         FEATURE_SOURCE_COLUMNS)


def quarantine_bad_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """'.h5' files that do not decode, with the first reason that applies."""
    return quarantined(decode_song_files(song_files(spark, data_dir)))


def extract_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the listing, write songs as gzip JSON lines, return them read back."""
    out = work_path(spark, "songs-json")
    extract(song_files(spark, data_dir), out, quarantine=out + "-quarantine")
    return read_songs_json(spark, out)


def files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files straight to split feature rows in one job."""
    features, _ = files_to_features_plan(song_files(spark, data_dir),
                                         work_path(spark, "file-features"))
    return features


def merge_reextracted_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded songs upserted by filename into a stored songs table, latest copy winning.

    The files are merged in two batches (split by a hash of their path): the first
    batch creates the stored table, the second is merged into it, as a re-copy of
    part of a corpus would be. Each batch decodes its own files only.
    """
    files = song_files(spark, data_dir)
    first = F.conv(F.substring(F.md5(F.col("path")), 1, 1), 16, 10).cast("int") < 8
    table = work_path(spark, "songs-table")

    def decoded(batch: DataFrame) -> DataFrame:
        rows = decode_song_files(batch, SONGS_COLUMNS, carry=["modification_time"])
        return rows.where(F.col("reason").isNull()).drop("reason")

    merge_songs(None, decoded(files.where(first))).write.parquet(table)
    merged = merge_songs(spark.read.parquet(table), decoded(files.where(~first)))
    return merged.select(*SONGS_COLUMNS)
