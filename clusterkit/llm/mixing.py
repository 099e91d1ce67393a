"""Mixing sources to target weights.

Every document gets a random key from a hash. The keys are cut into ranges; the word
totals of the ranges, summed along the key within each source, show in which range a
source's budget ends, and only that range is sorted row by row to find the key at which it
ends exactly. What each document contributes then follows from its key and its source's
cut, without moving any text.

A source whose budget exceeds its size is taken whole as often as that goes, and the rest
up to the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.storage import free_name, stored
from clusterkit.llm.words import word_counts

MOST_REPEATS = 3
RANGE_ROWS = 100_000
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of words in each text; 0 for a null text."""
    return pa.array(word_counts(texts), pa.int64())


def source_targets(sources: DataFrame, weights: Sequence[float],
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, get ``weights`` in turn, starting over at their
    end. All sizes together are shared out by weight; no target exceeds ``most_repeats``
    times its source's size, and what is over goes to the other sources by weight.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = most_repeats * F.col("source_size")
    weight = F.array(*(F.lit(float(w)) for w in weights))[
        (F.row_number().over(turn) - 1) % len(weights)]
    ranked = (sources.withColumn("weight", weight).withColumn("most", most)
              .withColumn("fills_at", F.col("most") / F.col("weight")))
    # In the order in which sources reach their limit, a source is full if the words left by
    # the earlier ones, shared with all later ones, reach its limit.
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    full = ranked.withColumn("full", F.col("fills_at") * sharing <= left)
    share = ((F.sum("source_size").over(every)
              - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0)))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
    target = F.when(F.col("full"), F.col("most")).otherwise(share * F.col("weight"))
    return full.select("source", "source_size", target.cast("double").alias("target"))


def source_cuts(sized: DataFrame, weights: Sequence[float],
                most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Where each source's budget ends, from rows of ``source``, ``key`` and ``size``.

    ``whole_passes`` counts how often the whole source is taken. Documents with a key below
    ``cut_key`` are taken once more, and of each document at that key ``cut_words`` words.
    """
    ranges = max(1, -(-sized.count() // RANGE_ROWS))
    ranged = sized.withColumn("range", F.shiftright("key", 31) * ranges / F.lit(2**32))
    ranged = ranged.withColumn("range", F.floor("range"))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = totals.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0,
                    F.floor(budget / F.col("source_size"))).otherwise(0).cast("int")
    targets = (source_targets(sources, weights, most_repeats)
               .withColumn("whole_passes", passes)
               .withColumn("rest", budget - F.col("whole_passes") * F.col("source_size")))
    targets = stored(targets, "mix-targets")

    along = Window.partitionBy("source").orderBy("range")
    sums = totals.withColumn("before", F.sum("range_size").over(along) - F.col("range_size"))
    ends_in = (sums.join(targets.select(F.col("source").alias("of"), "rest"),
                         F.col("source").eqNullSafe(F.col("of")))
               .where("before < rest and rest <= before + range_size")
               .select("of", F.col("range").alias("end_range"), "before", "rest"))
    by_key = (ranged.join(ends_in, F.col("source").eqNullSafe(F.col("of"))
                          & (F.col("range") == F.col("end_range")))
              .groupBy("of", "key", "before", "rest")
              .agg(F.sum("size").alias("key_size"), F.count(F.lit(1)).alias("ties")))
    here = F.col("before") - F.col("key_size") + F.sum("key_size").over(
        Window.partitionBy("of").orderBy("key"))
    cut = (by_key.withColumn("start", here)
           .where("start < rest and rest <= start + key_size")
           .select("of", F.col("key").alias("cut_key"),
                   F.ceil((F.col("rest") - F.col("start")) / F.col("ties")).alias("cut_words")))
    cuts = targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
    return stored(cuts, "mix-cuts")


def mixing_key(doc_id: Column, text: Column, seed: int) -> Column:
    """A random key from 0 to 2^63 - 1 that is the same in every run. It depends on the text
    too, so that documents with equal or null ids do not end a budget together."""
    return F.xxhash64(doc_id, text, F.lit(seed)).bitwiseAND(2**63 - 1)


def mix_shares(docs: DataFrame, weights: Sequence[float], seed: int = 1, text: str = "text",
               source: str = "source", doc_id: str = "doc_id",
               most_repeats: float = MOST_REPEATS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words of the text, 0 for null), ``source_size``, ``target``,
    ``taken``, where a document taken twice counts twice, and ``source``. Rows without text take no
    part; rows with the same doc_id and text share a key and are taken alike.
    """
    sized = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        mixing_key(F.col(doc_id), F.col(text), seed).alias("key"), count_words(text).alias("size")), "mix-sizes")
    cuts = source_cuts(sized, weights, most_repeats).withColumnRenamed("source", "of")
    once_more = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
                 .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
                 .otherwise(0))
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole_passes") * F.col("size") + once_more).cast("long").alias("taken"), "source")


def mix_documents(docs: DataFrame, weights: Sequence[float], seed: int = 1, text: str = "text",
                  source: str = "source", doc_id: str = "doc_id",
                  most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is taken.

    The document in which a source's budget ends appears with its first words up to there.
    """
    sized = stored(docs.select(
        F.col(source).alias("source"), mixing_key(F.col(doc_id), F.col(text), seed).alias("key"),
        count_words(text).alias("size")), "mix-sizes")
    cuts = source_cuts(sized, weights, most_repeats)
    cuts = cuts.select(F.struct("source", "whole_passes", "cut_key", "cut_words").alias("cut"))
    cut, again = free_name(docs, "cut"), free_name(docs, "again")
    key = mixing_key(F.col(doc_id), F.col(text), seed)
    at = F.col(cut)
    rows = docs.join(cuts.withColumnRenamed("cut", cut), F.col(source).eqNullSafe(at["source"]))
    # One entry per time the document is taken: null for its whole text, else a word limit.
    whole = at["whole_passes"] + F.when(key < at["cut_key"], 1).otherwise(0)
    limits = F.concat(F.array_repeat(F.lit(None).cast("long"), whole),
                      F.when(key == at["cut_key"], F.array(at["cut_words"]))
                      .otherwise(F.array().cast("array<bigint>")))
    first_words = F.array_join(F.slice(F.split(text, WORD_END), 1, F.col(again).cast("int")), "")
    taken = F.when(F.col(again).isNull(), F.col(text)).otherwise(first_words)
    return rows.withColumn(again, F.explode(limits)).select(
        *(taken.alias(c) if c == text else F.col(c) for c in docs.columns))
