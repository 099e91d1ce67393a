"""One-pass approximate statistics backed by mergeable sketches.

Distinct counts use HyperLogLog++ and percentiles Spark's quantile summaries. Each
sketch is built per partition and merged, so the state that moves is bounded by the
sketch size, not by the data. Frequent terms are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterkit.schema import TERMS


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """(column, approx_distinct) for each column: estimated distinct non-NULL values."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}")
                    for i, c in enumerate(columns)])
    entries = ", ".join(f"'{c}', `_d{i}`" for i, c in enumerate(columns))
    return wide.select(F.expr(f"stack({len(columns)}, {entries}) as (column, approx_distinct)")
                       ).select("column", F.col("approx_distinct").cast("long"))


def approx_quantiles(df: DataFrame, columns: list[str], qs: tuple[float, ...],
                     accuracy: int = 10000) -> DataFrame:
    """(feature, q, value) for each column and quantile, in one pass over the data.

    The rank error is at most 1/accuracy of the row count.
    """
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(qs), accuracy)
                    .alias(f"_q{i}") for i, c in enumerate(columns)])
    entries = ", ".join(f"'{c}', `_q{i}`" for i, c in enumerate(columns))
    per_feature = wide.select(F.expr(f"stack({len(columns)}, {entries}) as (feature, values)"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per_feature.select(
        "feature", F.explode(F.arrays_zip(qarr.alias("q"), F.col("values").alias("value")))
        .alias("_p")).select("feature", F.col("_p.q").alias("q"),
                             F.col("_p.value").cast("double").alias("value"))


def frequent_terms(songs: DataFrame, min_share: float = 0.01, column: str = TERMS) -> DataFrame:
    """Terms found in at least ``min_share`` of the rows with a term list, with their rows.

    A term counts once per row. Counts are exact: they are summed per task first, so the
    shuffle carries each task's vocabulary rather than the lists.
    """
    rows = songs.where(F.col(column).isNotNull())
    counts = (rows.select(F.explode(F.array_distinct(F.col(column))).alias("term"))
              .where(F.col("term").isNotNull())
              .groupBy("term").agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.where(F.col("approx_rows") >= F.lit(min_share * rows.count()))
