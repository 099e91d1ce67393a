"""Estimating release years from sound, since almost half of the songs have none.

A linear regression learns the year from the other model inputs. It reads the rows in one pass
and its size is the number of inputs.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterkit.operators.scaling import assemble
from clusterkit.schema import MODEL_INPUTS, SPLIT_SET, TEST_SET, TRAIN_SET

SOUND_INPUTS = [c for c in MODEL_INPUTS if c != "year"]


def estimate_years(features: DataFrame, inputs: list[str] = SOUND_INPUTS) -> DataFrame:
    """Add ``estimated_year`` and ``mean_year``, the mean of the years learnt from.

    Learns from training rows with a known year (not 0) and finite inputs. Estimates stay
    between the least and the greatest year learnt from; they are NULL for rows with an infinite
    input, and everywhere if there is nothing to learn from.
    """
    values = features.withColumn("_values", assemble(features, inputs))
    rows = values.withColumn("_finite", F.forall("_values", lambda x: F.abs(x) < float("inf")))
    rows = rows.withColumn("_vector", array_to_vector("_values"))
    known = rows.where((F.col(SPLIT_SET) == TRAIN_SET) & (F.col("year") != 0) & F.col("_finite"))
    least, greatest, mean = known.agg(F.min("year"), F.max("year"), F.avg("year")).first()
    if mean is None:
        estimate = F.lit(None)
    else:
        rows = LinearRegression(featuresCol="_vector", labelCol="year", predictionCol="_year") \
            .fit(known.select("_vector", "year")).transform(rows)
        estimate = F.when(F.col("_finite"), F.greatest(F.lit(least), F.least(F.lit(greatest), "_year")))
    return (rows.withColumns({"estimated_year": estimate.cast("double"),
                              "mean_year": F.lit(mean).cast("double")})
            .drop("_values", "_finite", "_vector", "_year"))


def year_errors(estimated: DataFrame) -> DataFrame:
    """One row: how many test rows have a known year and an estimate, and the mean absolute
    errors of the estimates and of always naming the mean year."""
    off = lambda column: F.avg(F.abs(F.col(column) - F.col("year")))
    return (estimated.where((F.col(SPLIT_SET) == TEST_SET) & (F.col("year") != 0)
                            & F.col("estimated_year").isNotNull())
            .agg(F.count(F.lit(1)).alias("test_rows"), off("estimated_year").alias("model"),
                 off("mean_year").alias("mean_year")))
