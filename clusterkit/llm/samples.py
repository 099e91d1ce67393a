"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Up to ``most_rows`` documents (``text``, ``label`` 0 or 1) whose labels may be learnt.

    Documents are picked by a hash of their id, so a rerun picks the same. Null labels are
    left out; of a document labelled several times the larger label counts. The ids are
    broadcast, which ``most_rows`` bounds.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
