"""Extraction: a folder of song files to the songs table as gzip JSON lines.

The corpus is listed recursively in executor tasks (``*.h5`` names only, hidden and
empty files too), each file is read and decoded in one task, and the decoded rows are
checkpointed to the shared checkpoint folder once. Both outputs, the songs and
the quarantine list of undecodable files, are then written from that checkpoint,
so no file is decoded twice and a lost executor costs a re-read of checkpoint
blocks rather than a re-decode of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterkit.schema import KEY, SONGS_COLUMNS
from clusterkit.session import checkpoint_root
from clusterkit.sources.corpus import list_files
from clusterkit.sources.formats import write_songs_json
from clusterkit.sources.songfile import (
    SONG_FILE_SUFFIX, decode_song_files, decoded_songs, quarantined,
)

# A task reads about this much of the corpus.
TASK_BYTES = 128 << 20


def scan_song_files(spark: SparkSession, corpus: str) -> DataFrame:
    """List the song files of a corpus folder as (path, modification_time, length), dealt to
    tasks that read about ``TASK_BYTES`` each."""
    files = list_files(spark, corpus, SONG_FILE_SUFFIX)
    total = files.agg(F.sum("length")).first()[0] or 0
    return files.repartition(max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES)))


def decode_once(files: DataFrame, columns: list[str] = SONGS_COLUMNS) -> DataFrame:
    """Decode files and checkpoint the result, cutting lineage back to the payloads."""
    checkpoint_root(files.sparkSession)
    return decode_song_files(files, columns).checkpoint(eager=True)


def extract(files: DataFrame, output: str, quarantine: str | None = None) -> DataFrame:
    """Decode song files, write the songs as gzip JSON lines and return the quarantine.

    ``output`` is overwritten. When ``quarantine`` is given, undecodable files are
    written there as Parquet (path, reason), also overwriting.
    """
    decoded = decode_once(files)
    write_songs_json(decoded_songs(decoded), output)
    bad = quarantined(decoded)
    if quarantine:
        bad.write.mode("overwrite").parquet(quarantine)
    return bad


def extract_job(spark: SparkSession, corpus: str, output: str) -> None:
    """Entry point: corpus folder in, songs JSON folder and its quarantine out."""
    extract(scan_song_files(spark, corpus), output,
            quarantine=f"{output.rstrip('/')}_quarantine")


def latest_versions(songs_with_time: DataFrame) -> DataFrame:
    """One row per filename: the version with the latest time, the greater path on ties.

    Ranking is partitioned by filename; a filename's versions are its copies, so a
    partition holds a handful of rows however skewed artists or terms are.
    """
    w = Window.partitionBy(KEY).orderBy(F.desc("modification_time"), F.desc("path"))
    ranked = songs_with_time.withColumn("_version", F.row_number().over(w))
    return ranked.where(F.col("_version") == 1).drop("_version")


def merge_songs(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert decoded songs into a table keyed by filename, keeping the latest version.

    Both inputs carry the 55 song columns plus ``path`` and ``modification_time``.
    The result is the same whatever the order or grouping of merges, because the
    latest version of each file wins and exact repeats collapse.
    """
    combined = incoming if existing is None else existing.unionByName(incoming)
    return latest_versions(combined.where(F.col(KEY).isNotNull()))
