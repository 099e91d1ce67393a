"""Featurization job: songs JSON in, train and test feature CSV folders out.

The featurized rows are written once per split from a single narrow plan (scan,
filter, row-local summaries, filter), and counted as they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterkit.operators.featurize import featurize
from clusterkit.schema import FEATURE_SOURCE_COLUMNS, SPLIT_SET, TEST_SET, TRAIN_SET
from clusterkit.session import checkpoint_root
from clusterkit.sources.formats import read_songs_json, write_feature_splits
from clusterkit.sources.songfile import decode_song_files, decoded_songs, quarantined


def featurize_to_splits(songs: DataFrame, output: str) -> int:
    """Write clean feature rows to ``output/trainSet`` and ``output/testSet``; return the count."""
    features = featurize(songs, split_column=SPLIT_SET)
    return write_feature_splits(features, output, SPLIT_SET, (TRAIN_SET, TEST_SET))


def featurize_job(spark: SparkSession, songs_json: str, output: str) -> int:
    """Entry point: read songs under the declared schema, write the feature splits."""
    count = featurize_to_splits(read_songs_json(spark, songs_json), output)
    print(f"clean songs: {count}")
    return count


def files_to_features(files: DataFrame, output: str | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Song files straight to split feature rows, plus the quarantine of bad files.

    Only the 26 columns featurization needs are decoded, once: the decoded rows are
    checkpointed, then featurized. With ``output``, the rows are written to
    ``output/trainSet`` and ``output/testSet`` as headed CSV and the quarantine to
    ``output/quarantine`` as Parquet, all overwriting.
    """
    checkpoint_root(files.sparkSession)
    decoded = decode_song_files(files, FEATURE_SOURCE_COLUMNS).checkpoint(eager=True)
    songs = decoded_songs(decoded, FEATURE_SOURCE_COLUMNS)
    features, bad = featurize(songs, split_column="split"), quarantined(decoded)
    if output:
        root = output.rstrip("/")
        write_feature_splits(features, root, "split", (TRAIN_SET, TEST_SET))
        bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return features, bad
