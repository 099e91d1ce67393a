"""Drawing documents so that they resemble a target corpus.

A document's features are its runs of consecutive words, hashed to buckets by CRC-32. A bucket
gains by how much more often the target has it than the corpus, and a document weighs the mean
gain of its features. Random noise that depends on the document's id only turns the highest
scores into a weighted draw without replacement, which a rerun repeats.

The separator-normalised text is scanned once, and the checksums of runs of any length come from
the same prefix checksums. Only bucket counts, a fixed number of them, meet on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.checksums import PrefixChecksums
from clusterkit.llm.storage import checkpointed
from clusterkit.llm.words import PUNCTUATION, pieces, utf8, word_spans

BUCKETS = 10_000
SCALE = 1000
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in lower case, each followed by one space, as bytes; each word's
    start and stop in them; and the n + 1 offsets of each text's words.

    Words are runs of letters, digits and non-ASCII characters; only A-Z is lower-cased."""
    raw, offsets = utf8(texts)
    starts, stops, first = word_spans(raw, offsets, PUNCTUATION)
    lengths = stops - starts
    new_stops = np.cumsum(lengths + 1) - 1
    new_starts = new_stops - lengths
    clean = np.full(len(starts) + int(lengths.sum()), ord(" "), np.uint8)
    inside = np.ones(len(clean), bool)
    inside[new_stops] = False
    clean[inside] = _LOWER[raw[~PUNCTUATION[raw]]]
    return clean, new_starts, new_stops, first


def features(texts: pa.Array, most_words: int,
             buckets: int) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each piece of ``texts``: the number of words of each text, and for every run length
    the buckets of all runs with the texts that they are in."""
    for part in pieces(texts):
        clean, starts, stops, first = normalised_words(part)
        checksums = PrefixChecksums(clean)
        text_of = np.repeat(np.arange(len(part)), np.diff(first))
        runs = []
        for more in range(min(most_words, len(starts))):
            whole = np.flatnonzero(text_of[:len(starts) - more] == text_of[more:])
            runs.append((checksums.of(starts[whole], stops[whole + more]).astype(np.int64) % buckets,
                         text_of[whole]))
        yield np.diff(first), runs


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row per bucket
    at most."""
    column = texts.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, runs in features(batch[column], most_words, buckets):
                for hashed, _ in runs:
                    counts += np.bincount(hashed, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used, "n": counts[used]})

    rows = (texts.mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    counts[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    return counts


@dataclass(frozen=True)
class Resemblance:
    """What each bucket gains, in thousandths, and the longest runs that count."""

    gains: np.ndarray
    most_words: int

    @classmethod
    def fit(cls, corpus: DataFrame, target: DataFrame, text: str = "text", most_words: int = 2,
            buckets: int = BUCKETS) -> Resemblance:
        """Compare all texts of ``target`` with all texts of ``corpus``. Every bucket counts once
        more than it occurs, so that none is impossible, and empty tables gain nothing."""
        of_corpus, of_target = (bucket_counts(df.select(text), most_words, buckets)
                                for df in (corpus, target))
        all_corpus, all_target = (float(counts.sum() + buckets) for counts in (of_corpus, of_target))
        gains = [math.floor(SCALE * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                 for s, t in zip(of_corpus.tolist(), of_target.tolist())]
        return cls(np.array(gains, np.int64), most_words)

    def of(self, text: Column) -> Column:
        """``n_words``, ``n_features`` and ``weight`` of a text: the mean gain of its features,
        rounded down. Null and wordless texts have none and weigh 0."""
        gains, most_words = self.gains, self.most_words
        fields = ("n_words", "n_features", "weight")

        @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in fields]))
        def weigh(texts: pa.Array) -> pa.Array:
            out = [np.zeros((3, 0), np.int64)]
            for words, runs in features(texts, most_words, len(gains)):
                n, total = np.zeros((2, len(words)), np.int64)
                for hashed, text_of in runs:
                    n += np.bincount(text_of, minlength=len(words))
                    # Sums stay far below 2**53, so the doubles in between are exact.
                    total += np.bincount(text_of, gains[hashed], len(words)).astype(np.int64)
                out.append(np.stack([words, n, total // np.maximum(n, 1)]))
            return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(out, axis=1))), names=fields)
        return weigh(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the seed and the id only; a null
    id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def draw_ranks(docs: DataFrame, model: Resemblance, percent: int = 10, least_words: int = 20,
               seed: int = 2024, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, for
    those drawn, their ``rank`` from 1.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    rounded down: the highest scores, ties to the smaller id. Rows that repeat an id or have none
    take part one by one.
    """
    weighed = docs.select(F.col(doc_id).alias("doc_id"), model.of(F.col(text)).alias("w"))
    scored = checkpointed(weighed.select("doc_id", "w.*").withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed)))
    long_enough = F.col("n_words") >= least_words
    # Scores are whole thousandths of a narrow range, so there are some ten thousand of them
    # however many documents there are, and each is held by a small share of the documents.
    held = scored.where(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    quota = (held.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    reached = (held.withColumn("before", F.coalesce(F.sum("n").over(higher), F.lit(0)))
               .where(F.col("before") < quota)
               .select("score", "before", F.lit(True).alias("enough")))
    placed = (scored.withColumn("enough", long_enough)
              .join(F.broadcast(reached), ["score", "enough"], "left"))
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    rank = F.col("before") + F.row_number().over(within)
    drawn = placed.where("before is not null").withColumn("rank", F.when(rank <= quota, rank))
    rest = placed.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                   seed: int = 2024, text: str = "text", doc_id: str = "doc_id",
                   most_words: int = 2) -> DataFrame:
    """The rows of ``docs`` that a draw towards ``target`` takes, whole and unchanged.

    The last rank drawn decides on every row by itself, so texts are not shuffled. Rows that
    share the last one's score and id are all taken.
    """
    model = Resemblance.fit(docs, target, text, most_words)
    last = (draw_ranks(docs, model, percent, least_words, seed, text, doc_id)
            .where("rank is not null").orderBy(F.desc("rank")).first())
    if last is None:
        return docs.limit(0)
    weighed = model.of(F.col(text))
    score = weighed["weight"] + noise(F.col(doc_id), seed)
    tied = F.lit(True) if last["doc_id"] is None else F.coalesce(F.col(doc_id) <= last["doc_id"], F.lit(False))
    return docs.where((weighed["n_words"] >= least_words)
                      & ((score > last["score"]) | ((score == last["score"]) & tied)))
