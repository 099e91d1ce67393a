"""Approximate nearest neighbours by collision counting.

Vectors are projected onto random lines, and each line's projections are kept as a sorted
array. A query looks at a window around its own projection on every line. Vectors that lie
in enough windows at once are compared exactly; while too few near ones are found, all
windows widen. Since a window is centred on the query, widening it needs no new index.

The vectors are dealt to blocks of bounded size, each with arrays of its own, and blocks of
queries visit all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
# A vector at the searched distance falls into a window with probability 0.68, so of 48
# windows it misses this many only about once in a hundred times.
COLLISIONS = 25
DISTANCES = (0.2, 0.28, 0.4, 0.57, 0.8, 1.0, 1.2, 1.4)
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048


class CollisionIndex:
    """Sorted projections of the directions of ``vectors``, whose rows have ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], LINES))
        projected = (vectors / self.lengths[:, None]) @ self.lines
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.sort(projected, axis=0).T.copy()

    def search(self, ids: np.ndarray, queries: np.ndarray,
               k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and cosines of its ``k`` nearest ids found, the nearest
        first and equal ones by id. Vectors with the query's own id are left out."""
        lengths = np.sqrt((queries * queries).sum(axis=1))
        projected = (queries / lengths[:, None]) @ self.lines
        # Where each line's windows begin and end, per width and query; the first is empty.
        begins, ends = (np.array([[np.searchsorted(line, at + sign * reach, side)
                                   for line, at in zip(self.sorted, projected.T)]
                                  for reach in (0, *DISTANCES)])
                        for sign, side in ((-1, "left"), (1, "right")))
        ends[0] = begins[0]
        for q, query in enumerate(queries):
            collisions = np.zeros(len(self.ids), np.int64)
            cosines = np.full(len(self.ids), np.nan)
            unseen = self.ids != ids[q]
            for step, reach in enumerate([*DISTANCES, None], start=1):
                if reach is None:  # too few near vectors at any width: compare all
                    rows = np.flatnonzero(unseen)
                else:
                    # A wider window adds what lies on either side of the one before.
                    added = [order[begin:end] for side in (
                        zip(self.order, begins[step, :, q], begins[step - 1, :, q]),
                        zip(self.order, ends[step - 1, :, q], ends[step, :, q])) for order, begin, end in side]
                    collisions += np.bincount(np.concatenate(added), minlength=len(self.ids))
                    rows = np.flatnonzero(unseen & (collisions >= COLLISIONS))
                unseen[rows] = False
                cosines[rows] = (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * lengths[q])
                near = reach and np.flatnonzero(cosines >= 1 - reach**2 / 2)
                if reach and len(near) >= k and len(np.unique(self.ids[near])) >= k:
                    break
            rows = np.flatnonzero(~np.isnan(cosines))
            rows = rows[np.lexsort((self.ids[rows], -cosines[rows]))]
            # An id may have several vectors; its nearest one counts.
            best = rows[np.sort(np.unique(self.ids[rows], return_index=True)[1])[:k]]
            yield self.ids[best], cosines[best]


def _comparable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), vectors.reshape(len(table), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding",
            vec_id: str = "vec_id", block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The ``k`` rows with the largest cosine to each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double precision; ties
    go to the smaller id. Rows without an id and vectors that are null, zero or hold null or
    non-finite components take no part, and vectors are compared with those of their own
    dimension. Rows that repeat an id count as one, with the best score.
    """
    usable = (vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
              .where(F.col(vec_id).isNotNull() & _comparable(F.col(vector)))
              .select(F.col(vec_id).cast("long").alias("id"), "is_query",
                      F.col(vector).cast("array<double>").alias("vector"))
              .withColumn("size", F.size("vector")))
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = (max(1, -(-n // most)) for n, most in
                            ((total, block_vectors), (asked, BLOCK_QUERIES)))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, others: int) -> DataFrame:
        # A row belongs to one block of its own side and visits every block of the other.
        return (rows.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    keys = ["size", "block", "query_block"]
    searched = dealt(usable, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    queries = dealt(usable.where("is_query"), "query_block", query_blocks, "block", blocks).groupBy(*keys)

    def search(queries: pa.Table, searched: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(searched):
            ids, asked = _matrix(queries)
            for own, (found, cosines) in zip(ids, CollisionIndex(*_matrix(searched)).search(ids, asked, k)):
                out.append((np.full(len(found), own), found, cosines))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = queries.cogroup(searched).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
