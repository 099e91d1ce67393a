"""Model inputs: choosing, assembling and min-max scaling the 49 numeric features.

Ranges are learned on the training rows in one aggregation (two numbers per
input, so the learned state is bounded by the width of the model, not the data)
and applied as plain column arithmetic: (x - min) / (max - min), 0.5 where the
training range is empty, with no clipping for rows outside the training range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.schema import IGNORED_INPUTS, KEY, MODEL_INPUTS, SPLIT_SET, TEST_SET, TRAIN_SET


def select_model_inputs(features: DataFrame, ignore: list[str] | None = None,
                        keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Key columns, then every feature column not ignored, in table order."""
    ignored = set(IGNORED_INPUTS if ignore is None else ignore) | {SPLIT_SET, *keep}
    inputs = [c for c in features.columns if c not in ignored]
    return features.select(*keep, *inputs)


def _checked(column: str) -> Column:
    c = F.col(column)
    return (F.when(c.isNull() | F.isnan(c.cast("double")),
                   F.raise_error(F.lit(f"model input {column} is NULL or NaN")))
            .otherwise(c.cast("double")))


def assemble(df: DataFrame, inputs: list[str] = MODEL_INPUTS, output: str = "features") -> Column:
    """The inputs packed in order into one array<double>; NULL or NaN raises an error."""
    return F.array(*[_checked(c) for c in inputs]).alias(output)


def train_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col(SPLIT_SET) == TRAIN_SET)


def test_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col(SPLIT_SET) == TEST_SET)


@dataclass(frozen=True)
class FeatureRanges:
    """Per-input minimum and maximum learned on training rows."""

    inputs: tuple[str, ...]
    mins: tuple[float, ...]
    maxs: tuple[float, ...]

    @classmethod
    def fit(cls, train: DataFrame, inputs: list[str] = MODEL_INPUTS) -> FeatureRanges:
        aggs = []
        for c in inputs:
            aggs.append(F.min(F.col(c).cast("double")).alias(f"min_{c}"))
            aggs.append(F.max(F.col(c).cast("double")).alias(f"max_{c}"))
        row = train.agg(*aggs).first()
        if row is None or any(row[f"min_{c}"] is None for c in inputs):
            raise ValueError("cannot learn feature ranges from an empty training set")
        return cls(tuple(inputs), tuple(float(row[f"min_{c}"]) for c in inputs),
                   tuple(float(row[f"max_{c}"]) for c in inputs))

    def scaled(self, i: int) -> Column:
        c = _checked(self.inputs[i])
        lo, hi = self.mins[i], self.maxs[i]
        if hi == lo:
            return F.lit(0.5).cast("double")
        return (c - F.lit(lo)) / F.lit(hi - lo)

    def scaled_array(self, output: str = "scaled") -> Column:
        """All inputs scaled to the training range, in slot order, as array<double>."""
        return F.array(*[self.scaled(i) for i in range(len(self.inputs))]).alias(output)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, n, lo, hi) for i, (n, lo, hi) in
                enumerate(zip(self.inputs, self.mins, self.maxs))]
        schema = T.StructType([
            T.StructField("slot", T.IntegerType()), T.StructField("feature", T.StringType()),
            T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType()),
        ])
        return spark.createDataFrame(rows, schema)


def with_scaled(features: DataFrame, ranges: FeatureRanges, output: str = "scaled",
                vector: str | None = None) -> DataFrame:
    """Add the scaled array and, if asked, the same values as an MLlib vector."""
    out = features.withColumn(output, ranges.scaled_array())
    if vector:
        out = out.withColumn(vector, array_to_vector(F.col(output)))
    return out


def feature_pipeline(inputs: list[str] = MODEL_INPUTS, k: int | None = None, seed: int = 123,
                     max_iter: int = 20, tol: float = 1e-4) -> Pipeline:
    """An MLlib pipeline: assemble the inputs, min-max scale them and optionally cluster.

    Fit it on the training rows and apply the fitted ``PipelineModel`` unchanged to
    any table; it can be saved and loaded with MLlib's persistence. The scaling is
    the same as ``FeatureRanges`` (0.5 for a constant input, no clipping), here in
    vector form.
    """
    stages = [VectorAssembler(inputCols=list(inputs), outputCol="features_raw",
                              handleInvalid="error"),
              MinMaxScaler(inputCol="features_raw", outputCol="features")]
    if k is not None:
        stages.append(KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                             predictionCol="prediction"))
    return Pipeline(stages=stages)
