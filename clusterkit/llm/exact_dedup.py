"""Exact deduplication by Grace hash partitioning.

Records are dealt to buckets by a hash of their whole normalised text. A bucket keeps a
hash table of complete texts and lets the first record of each text through. Texts for
which a bucket's table has no room left go to the next level, where another hash deals
them to new buckets, until every text has found a place. The buckets between levels are
Spark's shuffle files and checkpoints in the shared folder.

Texts are equal when identical after lower-casing A-Z only; a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.storage import checkpointed, free_name

BUCKET_BYTES = 96 << 20


def normalised(texts: pa.Array) -> Iterator[bytes]:
    """Each text's UTF-8 bytes with A-Z lower-cased; nothing for a null text."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").lower()


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each normalised text."""
    return pa.array([hashlib.sha256(text).digest() for text in normalised(texts)], pa.binary())


def drop_copies(docs: DataFrame, text: str = "text", order: str = "doc_id",
                digest: str | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One whole record per distinct text: the one with the largest ``order``, nulls last.

    Of records that tie there, one stays. ``digest`` names a column to add that holds the
    SHA-256 of the normalised text. ``bucket_bytes`` bounds the text that one task's table
    holds; a bucket of any size gives right results, a small one only adds levels. An empty
    table stays empty.
    """
    digest_column = digest or free_name(docs, "digest")
    waits = free_name(docs, "waits")
    newest_first = [(order, "descending")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies within a batch collapse before the shuffle, so that a text held by many
        # records sends few of them to its bucket.
        for batch in batches:
            best: dict[bytes, int] = {}
            texts = list(normalised(batch[text]))
            for row in pc.sort_indices(batch, newest_first, null_placement="at_end").to_pylist():
                best.setdefault(texts[row], row)
            kept = batch.take(pa.array(sorted(best.values()), pa.int64()))
            own = [hashlib.sha256(texts[row]).digest() for row in sorted(best.values())]
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(own, pa.binary())],
                                             names=[*batch.schema.names, digest_column])

    def admit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: set[bytes] = set()
        room = bucket_bytes
        for batch in batches:
            rows, waiting = [], []
            for row, content in enumerate(normalised(batch[text])):
                if content in table:
                    continue
                full = room < len(content) and bool(table)
                if not full:
                    table.add(content)
                    room -= len(content)
                rows.append(row)
                waiting.append(full)
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(waiting, pa.bool_())],
                                             names=[*batch.schema.names, waits])

    with_digest = T.StructType([*docs.schema.fields, T.StructField(digest_column, T.BinaryType())])
    admitted = T.StructType([*with_digest.fields, T.StructField(waits, T.BooleanType())])
    waiting = docs.mapInArrow(collapse, with_digest)
    survivors = None
    level = 0
    while survivors is None or not waiting.isEmpty():
        dealt = (waiting.repartition(F.xxhash64(digest_column, F.lit(level)))
                 .sortWithinPartitions(F.col(order).desc_nulls_last()))
        level_rows = checkpointed(dealt.mapInArrow(admit, admitted))
        placed = level_rows.where(~F.col(waits)).drop(waits)
        survivors = placed if survivors is None else survivors.unionByName(placed)
        waiting = level_rows.where(waits).drop(waits)
        level += 1
    return survivors if digest else survivors.drop(digest_column)


def copy_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every record with its group of equal texts: ``doc_id``, ``keep_id`` (the record that
    ``drop_copies`` lets stay), ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one record of a group is kept, also where a doc_id repeats or is null.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    keep = drop_copies(docs, digest="digest").select("digest", F.col("doc_id").alias("keep_id"))
    rows = docs.select("doc_id", text_digest("text").alias("digest"))
    counted = rows.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("repeats"))
    sizes = counted.groupBy("digest").agg(F.sum("repeats").alias("group_size"))
    groups = counted.join(sizes.join(keep, "digest"), "digest")
    one = F.explode(F.sequence(F.lit(1), F.col("repeats")))
    return groups.select("doc_id", "keep_id", "group_size", one.alias("nth"), "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
