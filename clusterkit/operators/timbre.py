"""Typical sounds: k-means over all timbre segments, counted in each song.

A song's mean timbre hides its parts. The segments of the training songs are clustered, and
each song is described by how many of its segments lie nearest to each centre. Counting works
on the song's own row, so only the fit reads segments one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterkit.schema import MATRIX_WIDTH


def usable_segments(matrix: str = "segments_timbre", width: int = MATRIX_WIDTH) -> Column:
    """The first ``width`` values of each segment that has as many, all of them finite."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    heads = F.transform(F.filter(matrix, lambda s: F.size(s) >= width), lambda s: F.slice(s, 1, width))
    return F.filter(heads, lambda s: F.forall(s, finite)).cast("array<array<double>>")


def _counts(centres: np.ndarray):
    def nearest(songs: pa.Array) -> pa.Array:
        counts = []
        for song in songs:
            values = song.values.flatten().to_numpy().reshape(-1, centres.shape[1])
            # The segment's own squared length is the same for all centres.
            codes = ((centres**2).sum(axis=1) - 2 * values @ centres.T).argmin(axis=1)
            counts.append(np.bincount(codes, minlength=len(centres)))
        return pa.array(counts, pa.list_(pa.int64()))

    nearest.__annotations__ = {"songs": pa.Array, "return": pa.Array}
    return F.arrow_udf(nearest, "array<long>")


def count_timbre_codes(songs: DataFrame, train: Column, k: int = 64, seed: int = 123,
                       rest: float = 1.0) -> DataFrame:
    """A row per row of ``songs`` and code that occurs in it: the columns of ``songs`` other than
    its matrix, ``code``, its ``centre`` and ``n_segments``.

    K-means runs on the segments of ``train`` rows until no centre moves by more than ``rest``;
    with fewer than ``k`` different segments, there are as many codes. Rows without usable
    segments give no row, and without any to learn from the result is empty.
    """
    rows = songs.withColumn("_segments", usable_segments()).drop("segments_timbre") \
        .where(F.size("_segments") > 0)
    segments = (rows.where(train).select(F.explode("_segments").alias("segment"))
                .select(array_to_vector("segment").alias("features")))
    centres = np.zeros((1, MATRIX_WIDTH))
    if segments.isEmpty():
        rows = rows.limit(0)
    else:
        # The solver for blocks of rows fails on fewer than k different segments.
        means = KMeans(k=k, seed=seed, maxIter=1000, tol=rest, solver="row").fit(segments)
        centres = np.array(means.clusterCenters())
    known = F.array(*(F.array(*map(F.lit, centre)) for centre in centres.tolist()))
    return (rows.withColumn("_segments", _counts(centres)("_segments"))
            .select("*", F.posexplode("_segments").alias("code", "n_segments")).where("n_segments > 0")
            .withColumn("centre", F.get(known, "code")).drop("_segments"))
