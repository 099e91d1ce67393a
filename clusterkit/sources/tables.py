"""Reading the stored tables: song files, the songs table and feature rows.

Tables are Parquet folders or files named ``<name>.parquet`` under a data folder.
Columns are bound by name to the declared schemas, so a table written with extra
or reordered columns still reads as the declared shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.schema import FEATURE_ROW_SCHEMA, SONGS_SCHEMA

SONG_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose a schema by column name: exactly its columns, in its order, cast to its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of a song corpus as (path, modification_time, length, content)."""
    return read_table(spark, data_dir, "song_files")


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs table under its declared 55-column schema."""
    return conform(read_table(spark, data_dir, "tracks"), SONGS_SCHEMA)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows (56 columns plus split_set) under their declared schema."""
    return conform(read_table(spark, data_dir, "feature_rows"), FEATURE_ROW_SCHEMA)
