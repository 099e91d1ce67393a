"""Streaming featurization and cluster assignment.

Featurizing a song needs only that song, so the batch featurization plan runs
unchanged on a stream: every arriving row is summarized, filtered and labelled as
it arrives, and the file sink writes train and test rows into split partitions
exactly once per row, with progress in the checkpoint.

Assignment scores arriving rows against a model fitted once on the training rows.
The model (training ranges and the MLlib k-means model with its cluster numbering)
is saved next to the output and loaded once when the stream starts; each batch is
scaled with column arithmetic and scored by the loaded model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clusterkit.operators.clustering import ClusterModel
from clusterkit.operators.featurize import featurize
from clusterkit.operators.scaling import FeatureRanges, with_scaled
from clusterkit.schema import KEY


def start_featurize(songs: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Featurize a stream of songs-table rows into ``output``, partitioned by split."""
    features = featurize(songs, split_column="split")
    writer = (features.writeStream.format("parquet").partitionBy("split")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(output)


def save_model(spark: SparkSession, ranges: FeatureRanges, model: ClusterModel,
               path: str) -> None:
    """Save training ranges and the k-means model (both model-sized) under ``path``."""
    ranges.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/ranges")
    model.save(spark, f"{path}/clusters")


def load_model(spark: SparkSession, path: str) -> tuple[FeatureRanges, ClusterModel]:
    """Load a saved model once; ranges are plain numbers held by the driver."""
    r = sorted(spark.read.parquet(f"{path}/ranges").collect(), key=lambda x: x["slot"])
    ranges = FeatureRanges(tuple(x["feature"] for x in r), tuple(x["min"] for x in r),
                           tuple(x["max"] for x in r))
    return ranges, ClusterModel.load(spark, f"{path}/clusters")


def assign_rows(rows: DataFrame, ranges: FeatureRanges, model: ClusterModel) -> DataFrame:
    """Filename and nearest-centre cluster of each row, scaled with training ranges."""
    scaled = with_scaled(rows, ranges, "scaled", vector="features")
    return model.assign(scaled).select(KEY, "cluster")


def start_assignment(rows: DataFrame, model_path: str, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Assign a stream of feature rows to clusters of the saved model."""
    ranges, model = load_model(rows.sparkSession, model_path)
    writer = (assign_rows(rows, ranges, model).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(output)


__all__ = ["start_featurize", "save_model", "load_model", "assign_rows", "start_assignment"]
