"""Intermediate tables and column names shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clusterkit.session import checkpointed, work_path

__all__ = ["Scratch", "checkpointed", "free_name", "stored"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """``df`` written to a new folder under the shared checkpoint folder, as ``table``, until ``delete``.

    Delete it only once everything derived from the table is stored itself."""

    def __init__(self, df: DataFrame, label: str):
        self.spark, self.path = df.sparkSession, work_path(df.sparkSession, label)
        df.write.parquet(self.path)
        self.table = self.spark.read.schema(df.schema).parquet(self.path)

    def delete(self) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
