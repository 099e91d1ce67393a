"""Packing documents into padded batches of bounded size.

The histogram of document lengths, gathered over all documents, decides into which length
buckets they go: dynamic programming finds the bucket limits with the least padding. Each
bucket's documents then form batches whose padded size stays within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterkit.llm.mixing import count_words
from clusterkit.llm.storage import free_name

# Lengths up to EXACT_LENGTHS have a histogram bar each; above, every doubling has
# BARS_PER_DOUBLING bars. The histogram thus has at most some 2,000 bars at any input size.
EXACT_LENGTHS = 512
BARS_PER_DOUBLING = 64
RANGE_ROWS = 100_000


def length_bar(length: Column) -> Column:
    """The histogram bar of a length."""
    doublings = F.log2(F.greatest(length, F.lit(1)) / EXACT_LENGTHS)
    return F.when(length <= EXACT_LENGTHS, length).otherwise(
        EXACT_LENGTHS + F.ceil(doublings * BARS_PER_DOUBLING)).cast("int")


def bucket_limits(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that pad the histogram's documents least.

    ``longest`` holds each bar's largest length in ascending order, ``counts`` its documents.
    """
    if not len(longest):
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    bars = len(longest)
    # padded[i, j]: tokens after padding if bars i to j form one bucket.
    padded = (below[None, 1:] - below[:-1, None]) * longest[None, :].astype(np.float64)
    padded[np.tril_indices(bars, -1)] = np.inf
    best, cuts = padded[0], []
    for _ in range(min(buckets, bars) - 1):
        through = np.vstack([np.zeros(bars), best[:-1, None] + padded[1:]])
        through[0] = best
        cuts.append(through.argmin(axis=0))
        best = through.min(axis=0)
    limits, end = [], bars - 1
    for step in reversed(cuts):
        start = int(step[end])
        if start:
            limits.append(int(longest[end]))
            end = start - 1
    return [int(longest[end]), *reversed(limits)]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = 16,
         batch_tokens: int = 65_536, order: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its place in a batch.

    Adds ``length`` (words of ``text`` unless a column is given; null counts as 0),
    ``padded_length`` (the limit of its length bucket), ``batch`` and ``place`` (from 0
    within the batch). A batch holds documents of one bucket, as many as fit ``batch_tokens``
    after padding; a document longer than that has a batch of its own. New columns take the
    place of columns of ``docs`` with the same names.
    """
    docs = docs.drop("length", "padded_length", "batch", "place")
    measured = docs.withColumn("length", F.coalesce(
        (count_words(text) if length is None else length).cast("long"), F.lit(0)))
    histogram = (measured.groupBy(length_bar(F.col("length")).alias("bar"))
                 .agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("count"))
                 .orderBy("bar").toPandas())
    longest, counts = histogram["longest"].to_numpy(), histogram["count"].to_numpy()
    limits = bucket_limits(longest, counts, buckets) or [0]
    held = np.bincount(np.searchsorted(limits, longest), counts, len(limits))
    ranges = np.maximum(1, -(-held // RANGE_ROWS)).astype(int)

    bucket, part, row = (free_name(measured, n) for n in ("bucket", "part", "row"))
    of_bucket = lambda values: F.array(*(F.lit(int(v)) for v in values))[F.col(bucket)]
    number = sum((F.when(F.col("length") > limit, 1).otherwise(0) for limit in limits[:-1]),
                 F.lit(0))
    within = Window.partitionBy(bucket, part).orderBy(order)
    rows_each = [max(1, batch_tokens // max(1, limit)) for limit in limits]
    placed = (measured.withColumn(bucket, number)
              .withColumn(part, F.pmod(F.xxhash64(order), of_bucket(ranges)))
              .withColumn(row, F.row_number().over(within) - 1))
    nth = F.floor(F.col(row) / of_bucket(rows_each))
    return (placed.withColumn("padded_length", of_bucket(limits).cast("long"))
            .withColumn("batch", F.concat_ws("-", bucket, part, nth))
            .withColumn("place", (F.col(row) % of_bucket(rows_each)).cast("int"))
            .drop(bucket, part, row))
