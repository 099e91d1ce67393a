"""Incremental, restartable extraction of song files as they arrive.

The corpus folder is read with Spark's streaming binary-file source. File
modification times are not arrival order, so the source is told to accept files
of any age: a late copy of an old song is extracted like any other. Progress
(which files belong to which batch, and which batches are done) lives in the
query's checkpoint, so a restart neither loses nor repeats a file.

Each micro-batch is decoded once and published atomically: songs and quarantine
rows are written to a staging folder and renamed into place as
``<output>/songs/batch_id=<n>`` and ``<output>/quarantine/batch_id=<n>``. A batch
that was published before a stop is recognised on replay and not decoded again,
and readers never see a half-written batch.

Spark's file source passes over empty files and hidden names. A sweep of the corpus
extracts those after each completed run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from clusterkit.schema import SONGS_COLUMNS, SONGS_SCHEMA
from clusterkit.sources.corpus import list_files, qualified
from clusterkit.sources.songfile import (
    SONG_FILE_SUFFIX, decode_song_files, decoded_songs, quarantined,
)

# Files of any age are new to the stream; the default would skip files more than a
# week older than the newest one seen.
ANY_FILE_AGE = "36500d"

# Spark's setting for the most tasks that one listing of files may take.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark's setting for the bytes that opening a file counts as when files are dealt to tasks.
# Its default, 4 MB, is many times the size of a song file, so tasks look full with few files.
OPEN_COST = "spark.sql.files.openCostInBytes"
SONG_OPEN_COST = 1 << 16

# A name, of a file or a folder above it, that Spark's file sources pass over.
HIDDEN = r"/(\.|_(?!metadata|common_metadata)[^/=]*(/|$))"

# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def song_file_stream(spark: SparkSession, corpus: str, max_files_per_batch: int = 1000,
                     pattern: str = "*.h5") -> DataFrame:
    """A stream of (path, modification_time, length, content) for files arriving in ``corpus``."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern)
            .option("maxFileAge", ANY_FILE_AGE)
            .option("maxFilesPerTrigger", max_files_per_batch)
            .load(corpus)
            .withColumnRenamed("modificationTime", "modification_time"))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, batch: DataFrame, final: str, fmt: str,
            options: dict[str, str] | None = None) -> None:
    """Write ``batch`` to a staging folder beside ``final``, then rename it into place."""
    target, fs = _hadoop_fs(spark, final)
    if fs.exists(target):
        return
    parent = final.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    batch.write.options(**(options or {})).format(fmt).save(staging)
    src, _ = _hadoop_fs(spark, staging)
    fs.mkdirs(target.getParent())
    if not fs.rename(src, target) and not fs.exists(target):
        raise OSError(f"could not publish {staging} as {final}")


class _StopRequested(Exception):
    pass


def _publish_files(files: DataFrame, output: str, batch: str) -> None:
    """Decode ``files`` once and publish their songs and quarantine, unless both are there."""
    spark = files.sparkSession
    songs_dir, quarantine_dir = (f"{output}/{kind}/batch_id={batch}"
                                 for kind in ("songs", "quarantine"))
    songs_path, fs = _hadoop_fs(spark, songs_dir)
    quarantine_path, _ = _hadoop_fs(spark, quarantine_dir)
    if fs.exists(songs_path) and fs.exists(quarantine_path):
        return
    decoded = decode_song_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(spark, decoded_songs(decoded), songs_dir, "json", {"compression": "gzip"})
        publish(spark, quarantined(decoded), quarantine_dir, "parquet")
    finally:
        decoded.unpersist()


def _batch_writer(output: str, max_batches: int | None):
    done = {"n": 0}

    def write_batch(files: DataFrame, batch_id: int) -> None:
        if max_batches is not None and done["n"] >= max_batches:
            raise _StopRequested(f"stopping before batch {batch_id}")
        _publish_files(files, output, str(batch_id))
        done["n"] += 1

    return write_batch


def start_extraction(files: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True, max_batches: int | None = None
                     ) -> StreamingQuery:
    """Start extracting a stream of song files into ``output``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling for new files. ``max_batches`` ends this run after
    that many batches; a later run with the same checkpoint carries on. Beside a
    polling query, call ``sweep_hidden_files`` from time to time.
    """
    writer = (files.writeStream.foreachBatch(_batch_writer(output.rstrip("/"), max_batches))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def sweep_hidden_files(spark: SparkSession, corpus: str, output: str) -> None:
    """Extract the song files that the file source never delivers, each once.

    These are empty files and those with a hidden name or folder. A sweep first publishes
    the list of its files and then their rows, so one that was stopped is finished from its
    list by the next. Run one sweep of an output at a time.
    """
    output = output.rstrip("/")
    lists, fs = _hadoop_fs(spark, f"{output}/sweeps/batch_id=*")
    done = len(fs.globStatus(lists) or [])

    def finish(sweep: int) -> None:
        listed = spark.read.schema("path string").parquet(f"{output}/sweeps/batch_id={sweep}")
        _publish_files(listed.repartition(spark.sparkContext.defaultParallelism), output,
                       f"sweep-{sweep}")

    inside = F.substring("path", len(qualified(spark, corpus)) + 1, 1 << 30)
    files = (list_files(spark, corpus, SONG_FILE_SUFFIX)
             .where((F.col("length") == 0) | inside.rlike(HIDDEN)).select("path"))
    if done:
        finish(done - 1)
        swept = spark.read.schema("path string").parquet(f"{output}/sweeps")
        files = files.join(swept.select("path"), "path", "left_anti")
    if files.head(1):
        publish(spark, files, f"{output}/sweeps/batch_id={done}", "parquet")
        finish(done)


@contextmanager
def _few_tasks(spark: SparkSession) -> Iterator[None]:
    """While inside, a query that starts looks up and decodes the files of a batch in about one
    task per core, or more where ``spark.sql.files.maxPartitionBytes`` asks for smaller ones.

    By default Spark looks up each file in a task of its own and decodes few in one. Starting
    those tasks takes about as long as decoding the files.
    """
    before = {name: spark.conf.get(name) for name in (LISTING_TASKS, OPEN_COST)}
    spark.conf.set(LISTING_TASKS, min(int(before[LISTING_TASKS]),
                                      spark.sparkContext.defaultParallelism))
    spark.conf.set(OPEN_COST, SONG_OPEN_COST)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_extraction(files: DataFrame, output: str, checkpoint: str,
                   max_batches: int | None = None, corpus: str | None = None) -> bool:
    """Process the files available now; return False if stopped early by ``max_batches``.

    With ``corpus``, a completed run ends with a sweep for empty and hidden song files.
    """
    try:
        with _few_tasks(files.sparkSession):
            start_extraction(files, output, checkpoint, True, max_batches).awaitTermination()
    except Exception as exc:
        if "_StopRequested" in str(exc) or "stopping before batch" in str(exc):
            return False
        raise
    if corpus:
        sweep_hidden_files(files.sparkSession, corpus, output)
    return True


def read_extracted(spark: SparkSession, output: str) -> DataFrame:
    """The songs published so far, under the declared schema."""
    rows = spark.read.schema(SONGS_SCHEMA).json(f"{output.rstrip('/')}/songs")
    return rows.select(*SONGS_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output.rstrip('/')}/quarantine").select("path", "reason")


__all__ = ["song_file_stream", "start_extraction", "run_extraction", "read_extracted",
           "read_quarantine", "publish", "sweep_hidden_files"]
