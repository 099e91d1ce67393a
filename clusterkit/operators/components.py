"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterkit.session import checkpointed


def _nearest(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each link (``node``, ``other``) with the smallest of the node and its ``candidates``."""
    least = candidates.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node that
    is not a root itself. ``links`` has two columns of comparable node ids.

    Large and small stars alternate: nodes hang themselves and their neighbours onto the
    smallest node in reach until every component is one star. Rounds grow with the logarithm
    of the longest chain, and rows never outnumber the links.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges = checkpointed(edges)
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_nearest(both, both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        near = _nearest(large, large)
        small = (near.where("other != least").select(F.col("other").alias("node"), "least")
                 .unionAll(near.select("node", "least")).distinct()
                 .withColumnRenamed("least", "other"))
        edges = checkpointed(small)
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.withColumnRenamed("other", "root")
        state = new
