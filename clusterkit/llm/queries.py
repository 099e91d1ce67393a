"""Named queries over the text tables of a data folder: ``documents``, ``labels``, ``pages``
and ``embeddings``. Each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterkit.llm.exact_dedup import copy_groups
from clusterkit.llm.importance import Resemblance, draw_ranks
from clusterkit.llm.licences import scan_licences
from clusterkit.llm.mixing import mix_shares
from clusterkit.llm.near_dedup import near_copies
from clusterkit.llm.neighbours import nearest
from clusterkit.llm.packing import pack
from clusterkit.llm.page_text import extract_main_text
from clusterkit.llm.quality import fit_quality, quality_score
from clusterkit.llm.quality_rules import judged
from clusterkit.llm.samples import held_out
from clusterkit.llm.toxicity import fit_toxicity, toxicity

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and group of near copies."""
    return near_copies(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and toxic spans, from labels of the others."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(model).alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score",
                    (F.col("toxicity.score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"),
                    "toxicity.spans"))


def licences_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines of documents that are a known licence or licence notice."""
    return scan_licences(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_shares(table(spark, folder, "documents"), SOURCE_WEIGHTS)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, from labels of the others."""
    docs = table(spark, folder, "documents")
    score = quality_score(fit_quality(docs, table(spark, folder, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one to keep."""
    return copy_groups(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length bucket, batch and place in the batch."""
    return pack(table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(table(spark, folder, "pages"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether it keeps the quality rules."""
    return judged(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn for resembling the benchmark by their single words."""
    docs = table(spark, folder, "documents")
    model = Resemblance.fit(docs, table(spark, folder, "benchmark"), most_words=1)
    return draw_ranks(docs, model).select("doc_id", "n_features", "weight", "score", "rank")
