"""Named queries that turn song text into word lists and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterkit.functions.split import is_train
from clusterkit.functions.text import tokenize
from clusterkit.operators.text import embed, minmax_scale_vectors, tokenize_columns
from clusterkit.schema import KEY
from clusterkit.sources.tables import songs


def tokenize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists of each song's artist id, artist name and title."""
    return tokenize_columns(songs(spark, data_dir))


def _title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = songs(spark, data_dir).select(KEY, tokenize("title").alias("title_words"))
    return embed(rows, "title_words", "title_vec")


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title as the mean of its words' learned vectors."""
    return _title_vectors(spark, data_dir).select(KEY, "title_vec")


def embed_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song as the mean of the learned vectors of its similar-artist ids."""
    rows = songs(spark, data_dir).select(KEY, "similar_artists")
    return embed(rows, "similar_artists", "similar_vec").select(KEY, "similar_vec")


def scale_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title vectors rescaled per dimension to the range over training songs."""
    vectors = _title_vectors(spark, data_dir)
    train = vectors.where(F.col(KEY).isNotNull() & is_train(KEY))
    scaled = minmax_scale_vectors(train, vectors, "title_vec", "title_vec_scaled")
    return scaled.select(KEY, "title_vec_scaled")
