"""Hard negatives for contrastive training: vectors that score nearly as high with an anchor as one
of its positives, but carry another label.

Candidates are dealt to blocks of bounded size. Each block's cover tree is built once, stored and
visited by all anchors twice: first for their positives, then for negatives within the windows of
scores that the positives set.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterkit.llm.cover_tree import CoverTree
from clusterkit.llm.storage import checkpointed, stored

BLOCK_VECTORS = 8_192
BLOCK_ANCHORS = 2_048
SCALE = 256


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _plant(key: tuple, rows: pa.Table) -> pa.Table:
    """One block's tree. Of rows that repeat an id, the one with the least label and vector counts."""
    vectors, ids, labels = _matrix(rows["vector"], len(rows)), rows["id"].to_numpy(), rows["label"].to_numpy()
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    kept = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    tree = pickle.dumps(CoverTree(ids[kept], labels[kept], vectors[kept]), protocol=5)
    return pa.table({"size": [key[0].as_py()], "block": [key[1].as_py()], "tree": pa.array([tree], pa.binary())})


def _windows(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Names, lows and highs of lists of windows, a row per list. Shorter lists end in windows that hold no score."""
    sizes = lists.value_lengths().to_numpy()
    given = np.arange(sizes.max()) < sizes[:, None]
    tables = np.zeros(given.shape, np.int64), np.full(given.shape, np.inf), np.full(given.shape, -np.inf)
    for table, values in zip(tables, lists.flatten().flatten()):
        table[given] = values.to_numpy()
    return tables


def _visit(trees: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, same_label: bool,
           k: int) -> DataFrame:
    """The ``k`` best candidates in every window of every anchor: ``id``, ``window``, ``other``,
    ``score`` and ``rank``. ``anchors`` has ``id``, ``label``, ``size``, ``vector`` and ``windows``, a list of
    (``window``, ``low``, ``high``)."""
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["size", "block", "anchor_block"]
    visitors = (anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id", F.lit("anchor")), F.lit(anchor_blocks)))
                .withColumn("block", every(blocks)))

    def search(visitors: pa.Table, visited: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if len(visitors):
            vectors = _matrix(visitors["vector"], len(visitors))
            ids, labels = visitors["id"].to_numpy(), visitors["label"].to_numpy()
            names, lows, highs = _windows(visitors["windows"].combine_chunks())
            for blob in visited["tree"]:
                query, window, others, scores = pickle.loads(blob.as_buffer()).search(
                    vectors, ids, labels, same_label, lows, highs, k)
                out.append((ids[query], names[query, window], others, scores))
        found = dict(zip(("id", "window", "other", "score"), map(np.concatenate, zip(*out))))
        return pa.table(found | {"score": found["score"].astype(np.int64)})

    found = (visitors.groupBy(*keys).cogroup(trees.withColumn("anchor_block", every(anchor_blocks)).groupBy(*keys))
             .applyInArrow(search, "id long, window long, other long, score long"))
    best_first = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: str = "label",
                   vector: str = "embedding", vec_id: str = "vec_id", positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For each row for which ``is_anchor`` holds and each of its ``positives`` best rows of the same
    label: the best ``negatives`` rows of other labels that score from ``least_percent`` to a hundred
    percent of what the positive scores.

    Scores are inner products of the vectors' components times 256, rounded down. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the smaller id. Rows without id, label or vector and vectors with
    null or non-finite components take no part, and vectors are compared with those of their own
    dimension. Of rows that repeat an id one counts, that with the least label and vector. A positive
    below zero has no negatives.
    """
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))  # Neither null nor NaN is below infinity.
    whole = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    labelled = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                               F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector).alias("vector"),
                               F.size(vector).cast("long").alias("size"))
                .where("id is not null and label is not null and size > 0"))
    # Filters look at the vectors as given; they are rounded once, and only in rows that stay.
    usable = labelled.where(finite)
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks, anchor_blocks = max(1, -(-total // block_vectors)), max(1, -(-asked // BLOCK_ANCHORS))
    # Rows of one id share a block, so that each block can tell its repeated ids by itself.
    trees = stored(usable.withColumn("vector", whole).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
                   .groupBy("size", "block").applyInArrow(_plant, "size long, block long, tree binary"), "cover-trees")
    anchors = stored(labelled.where("is_anchor").where(finite).withColumn("vector", whole).groupBy("id")
                     .agg(F.min(F.struct("label", "vector", "size")).alias("a")).select("id", "a.*"), "anchors")

    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(float("-inf")).alias("low"),
                                F.lit(float("inf")).alias("high")))
    best = checkpointed(_visit(trees, anchors.withColumn("windows", anywhere), blocks, anchor_blocks, True, positives))
    # A whole score is at least so many percent of another if it reaches that share rounded up.
    share = F.ceil(F.col("score") * least_percent / F.lit(100)).cast("double")
    windows = best.groupBy("id").agg(F.collect_list(F.struct(
        F.col("other").alias("window"), share.alias("low"), F.col("score").cast("double").alias("high"))).alias("windows"))
    found = _visit(trees, anchors.join(windows, "id"), blocks, anchor_blocks, False, negatives)
    chosen = best.select("id", F.col("other").alias("window"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), F.col("window").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
