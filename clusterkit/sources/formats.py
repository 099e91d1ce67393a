"""File formats between jobs: gzip JSON lines, headed CSV splits, Parquet and reports.

Readers always bind an explicit schema where one is declared, so a malformed JSON
line becomes an all-NULL row instead of changing the inferred types, and a CSV
split reads back with the declared column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.schema import FEATURE_SCHEMA, SONGS_SCHEMA, SPLIT_SET, TEST_SET, TRAIN_SET
from clusterkit.sources.tables import conform

# Header names the original featurization wrote for matrix means, and ours.
_LEGACY_MATRIX_HEADERS = {
    f"avg({m}[{j}])": f"{m}_mean_{j}"
    for m in ("segments_timbre", "segments_pitches") for j in range(12)
}


ROWS_PER_FILE = 1_000_000
# Text comes back as it was: spaces are kept, and NULL is told from an empty text.
_EXACT_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\\N"}
# A text that looks like the marker for NULL gets a sign more in front while it is in a file.
_LIKE_NULL = r"^=*\\N$"


def _texts(rows: DataFrame, change) -> DataFrame:
    """``rows`` with ``change`` applied to texts that look like the marker for NULL."""
    return rows.withColumns({
        f.name: F.when(F.col(f"`{f.name}`").rlike(_LIKE_NULL), change(F.col(f"`{f.name}`")))
        .otherwise(F.col(f"`{f.name}`"))
        for f in rows.schema.fields if isinstance(f.dataType, T.StringType)})


def _marked(rows: DataFrame) -> DataFrame:
    return _texts(rows, lambda text: F.concat(F.lit("="), text))


def _unmarked(rows: DataFrame) -> DataFrame:
    return _texts(rows, lambda text: F.substring(text, 2, 1 << 30))


def write_songs_json(songs: DataFrame, path: str) -> None:
    """Overwrite ``path`` with gzip-compressed JSON lines, one object per song."""
    songs.write.mode("overwrite").option("compression", "gzip").json(path)


def read_songs_json(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """JSON-lines songs under the declared schema; malformed lines read as all-NULL rows."""
    return spark.read.schema(SONGS_SCHEMA).option("mode", mode).json(path)


def write_feature_splits(features: DataFrame, root: str, split_column: str = SPLIT_SET,
                         labels: tuple[str, str] = (TRAIN_SET, TEST_SET)) -> int:
    """Overwrite ``root/<label>`` for each split label with headed CSV of its rows.

    Returns the number of rows written, counted on the way. Files hold at most
    ``ROWS_PER_FILE`` rows, since a reader cannot split text with line breaks in it.
    """
    written = 0
    for label in labels:
        rows = Observation()
        part = (_marked(features.where(F.col(split_column) == label).drop(split_column))
                .observe(rows, F.count(F.lit(1)).alias("rows")))
        (part.write.mode("overwrite").options(**_EXACT_TEXT, maxRecordsPerFile=ROWS_PER_FILE)
         .csv(f"{root.rstrip('/')}/{label}"))
        written += rows.get["rows"]
    return written


def read_feature_split(spark: SparkSession, root: str, split: str = TRAIN_SET,
                       schema: T.StructType | None = FEATURE_SCHEMA) -> DataFrame:
    """One split of the feature table with its header.

    With a schema, columns are typed by it (and bound by header name); without one,
    types are inferred. Headers written by the original featurization, such as
    ``avg(segments_timbre[0])``, are renamed to ours.
    """
    path = f"{root.rstrip('/')}/{split}"
    raw = _unmarked(spark.read.options(**_EXACT_TEXT, multiLine=True, inferSchema=schema is None)
                    .csv(path))
    for old, new in _LEGACY_MATRIX_HEADERS.items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    return raw if schema is None else conform(raw, schema)


def read_feature_splits(spark: SparkSession, root: str,
                        labels: tuple[str, str] = (TRAIN_SET, TEST_SET)) -> DataFrame:
    """Both splits, with split_set taken from the folder each row was read from."""
    parts = [read_feature_split(spark, root, label).withColumn(SPLIT_SET, F.lit(label))
             for label in labels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_feature_parquet(features: DataFrame, path: str, split_column: str = SPLIT_SET) -> None:
    """Overwrite ``path`` with Parquet partitioned by split, one sub-folder per value."""
    features.write.mode("overwrite").partitionBy(split_column).parquet(path)


def read_feature_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_report(report: DataFrame, path: str, order_by: list[str], one_file: bool = True) -> None:
    """Overwrite ``path`` with headed CSV sorted by ``order_by``.

    Reports bounded by clusters, ranks or terms go to one file. A report with a row per song
    needs ``one_file=False``: its files, in name order, hold the rows in sorted order.
    """
    ordered = _marked(report.orderBy(*order_by))
    (ordered.coalesce(1) if one_file else ordered).write.mode("overwrite") \
        .options(**_EXACT_TEXT).csv(path)


def read_report(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A report as it was written, typed by ``schema`` or, without one, by its values."""
    reader = spark.read.options(**_EXACT_TEXT, multiLine=True)
    return _unmarked((reader.schema(schema) if schema else reader.option("inferSchema", True))
                     .csv(path))


__all__ = [
    "write_songs_json", "read_songs_json", "write_feature_splits", "read_feature_split",
    "read_feature_splits", "write_feature_parquet", "read_feature_parquet", "write_report",
    "read_report", "conform",
]
