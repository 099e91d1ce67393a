"""Term reports: which terms each cluster holds and which dominate it.

Counts are aggregated once per (term, cluster) with map-side partial aggregation,
so a term held by a large share of rows costs one small partial row per task, not
a hot shuffle partition. Ranking runs on those counts, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterkit.schema import SPLIT_SET, TERMS, TEST_SET, TRAIN_SET


def term_cluster_counts(df: DataFrame, term: str = TERMS, cluster: str = "cluster") -> DataFrame:
    return (df.groupBy(F.col(term).alias("term"), F.col(cluster).alias("cluster"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def crosstab(df: DataFrame, k: int, term: str = TERMS, cluster: str = "cluster") -> DataFrame:
    """One row per term, one zero-filled count column per cluster id 0..k-1."""
    pivoted = (df.groupBy(F.col(term).alias("term"))
               .pivot(cluster, list(range(k))).agg(F.count(F.lit(1))))
    cols = [F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(f"cluster_{i}")
            for i in range(k)]
    return pivoted.select("term", *cols)


def top_terms(df: DataFrame, n: int = 6, term: str = TERMS, cluster: str = "cluster") -> DataFrame:
    """The n most frequent terms per cluster, by count descending then term ascending.

    Only terms that occur are listed, terms are kept whole, and ranks start at 1.
    """
    counts = term_cluster_counts(df, term, cluster).where(F.col("term").isNotNull())
    w = Window.partitionBy("cluster").orderBy(F.desc("n_rows"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "term",
                         F.col("n_rows").cast("long"))


def top_terms_grid(spark: SparkSession, top: DataFrame, k: int, n: int = 6) -> DataFrame:
    """Lay ranked terms out as n rows (rank 1..n) by k cluster columns, NULL-padded."""
    wide = top.groupBy("rank").pivot("cluster", list(range(k))).agg(F.first("term"))
    ranks = spark.range(1, n + 1).select(F.col("id").cast("int").alias("rank"))
    joined = ranks.join(wide, "rank", "left")
    return joined.select("rank", *[F.col(str(i)).cast("string").alias(f"cluster_{i}")
                                   for i in range(k)]).orderBy("rank")


def term_split_counts(features: DataFrame, term: str = TERMS) -> DataFrame:
    """Rows per term overall and per split."""
    return (features.groupBy(F.col(term).alias("term"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col(SPLIT_SET) == TRAIN_SET, 1)).alias("n_train"),
                 F.count(F.when(F.col(SPLIT_SET) == TEST_SET, 1)).alias("n_test")))


def term_drift(df: DataFrame, n: int = 6, term: str = TERMS, cluster: str = "cluster") -> DataFrame:
    """Each cluster's terms that rank among the first ``n`` in the training or the held-out rows, with
    their rows, rank and share of the cluster in both.

    Ranks go by rows, then term. Without rows in a split, a term has no rank there, and a cluster
    no shares.
    """
    counts = df.groupBy(F.col(cluster).cast("int").alias("cluster"), F.col(term).alias("term")).agg(
        *(F.count_if(F.col(SPLIT_SET) == label).alias(f"n_{name}")
          for name, label in (("train", TRAIN_SET), ("test", TEST_SET))))
    for name in ("train", "test"):
        rows = F.col(f"n_{name}")
        best = Window.partitionBy("cluster").orderBy(rows.desc(), "term")
        total = F.sum(rows).over(Window.partitionBy("cluster"))
        counts = counts.withColumns({
            f"rank_{name}": F.when(rows > 0, F.row_number().over(best)).cast("int"),
            f"share_{name}": F.try_divide(rows, total)})
    return counts.where((F.col("rank_train") <= n) | (F.col("rank_test") <= n)).select(
        "cluster", "term", "n_train", "n_test", "rank_train", "rank_test", "share_train", "share_test")


def term_lift(df: DataFrame, term: str = TERMS, cluster: str = "cluster") -> DataFrame:
    """Per (cluster, term): rows, and lift = share of the cluster's rows holding the term
    over the share of all rows holding it.

    Lift above 1 marks a term over-represented in the cluster, so a term common
    everywhere does not top every cluster's list. Counts come from one partial
    aggregation; the cluster totals (k rows, the overall total added by a window
    over those k rows) are joined by broadcast.
    """
    counts = term_cluster_counts(df, term, cluster).where(F.col("term").isNotNull())
    by_cluster = (counts.groupBy("cluster").agg(F.sum("n_rows").alias("_cluster_rows"))
                  .withColumn("_total", F.sum("_cluster_rows").over(Window.partitionBy())))
    by_term = counts.groupBy("term").agg(F.sum("n_rows").alias("_term_rows"))
    joined = counts.join(F.broadcast(by_cluster), "cluster").join(by_term, "term")
    lift = ((F.col("n_rows") / F.col("_cluster_rows"))
            / (F.col("_term_rows") / F.col("_total")))
    return joined.select(F.col("cluster").cast("int"), "term", F.col("n_rows").cast("long"),
                         lift.alias("lift"))
