"""Listing and reading a corpus folder in executor tasks.

Spark's own file sources skip names that begin with a dot or an underscore, and files
without bytes. Copies of songs do have such names, so this listing sees every file. It goes
down the folders level by level: the folders of a level are dealt to tasks, each of which
lists its own, and the driver only learns whether a further level exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterkit.session import checkpointed

LISTED = "path string, modification_time timestamp, length long, is_folder boolean"


@cache
def _store(scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system that holds ``path``, written as Spark writes it, and its name there."""
    if path.startswith(("/", "file:")):
        return arrow_fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, _, rest = path.partition("://")
    authority, _, name = rest.partition("/")
    store, base = _store(scheme, authority)
    return store, f"{base.rstrip('/')}/{name}"


def read_file(path: str) -> bytes:
    store, name = file_system(path)
    with store.open_input_stream(name, compression=None) as stream:
        return stream.read()


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            store, name = file_system(folder)
            infos = store.get_file_info(arrow_fs.FileSelector(name))
            yield pa.RecordBatch.from_arrays([
                pa.array([f"{folder.rstrip('/')}/{i.base_name}" for i in infos], pa.string()),
                pa.array([i.mtime for i in infos], pa.timestamp("us", "UTC")),
                pa.array([i.size for i in infos], pa.int64()),
                pa.array([i.type == arrow_fs.FileType.Directory for i in infos], pa.bool_()),
            ], names=["path", "modification_time", "length", "is_folder"])


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark and this listing write the paths of files."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(named).toString()


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Every file under ``folder`` whose name ends in ``suffix``, whatever it begins with, as
    (path, modification_time, length). The listing is taken once, when this is called."""
    level = spark.createDataFrame([(qualified(spark, folder),)], "path string")
    levels, tasks = [], 1
    while not levels or level.head(1):
        listed = checkpointed(level.repartition(tasks).mapInArrow(_list_folders, LISTED))
        levels.append(listed.where(~F.col("is_folder") & F.col("path").endswith(suffix)))
        level = listed.where("is_folder").select("path")
        tasks = spark.sparkContext.defaultParallelism
    return reduce(DataFrame.unionAll, levels).drop("is_folder")
