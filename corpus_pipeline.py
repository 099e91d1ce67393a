"""From raw documents to training batches: reject poor documents, drop exact and near copies,
mix the sources and pack the result.

Run it with ``spark-submit corpus_pipeline.py <folder> <output>``, where the folder holds
``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from clusterkit.llm.exact_dedup import drop_copies
from clusterkit.llm.mixing import mix_documents
from clusterkit.llm.near_dedup import drop_near_copies
from clusterkit.llm.packing import pack
from clusterkit.llm.quality import fit_quality, quality_score
from clusterkit.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, table
from clusterkit.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learnt from the folder's labels, does not reject."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality_score(model) >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their weighted shares, documents repeated where a share needs it."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its place in a padded batch."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_similar_documents),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
