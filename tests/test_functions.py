"""Row-local functions on small hand-built rows, including odd ones."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clusterkit.functions.arrays import array_mean, array_std, matrix_column_mean, pick_term


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("values, mean, std", [
    ([1.0, 2.0, 3.0, 4.0], 2.5, 1.118034),
    ([5.0], 5.0, 0.0),
    ([1000000.0, 1000001.0, 1000002.0], 1000001.0, 0.816497),
])
def test_series_mean_and_std(spark, values, mean, std):
    schema = "a array<float>"
    assert _one(spark, array_mean("a"), values, schema) == pytest.approx(mean)
    assert _one(spark, array_std("a"), values, schema) == pytest.approx(std, abs=1e-6)


@pytest.mark.parametrize("values", [[], None, [1.0, None]])
def test_series_summaries_are_null_for_empty_null_or_holey(spark, values):
    schema = "a array<float>"
    assert _one(spark, array_mean("a"), values, schema) is None
    assert _one(spark, array_std("a"), values, schema) is None


def test_series_summaries_propagate_nan(spark):
    schema = "a array<float>"
    assert math.isnan(_one(spark, array_mean("a"), [1.0, float("nan")], schema))
    assert math.isnan(_one(spark, array_std("a"), [1.0, float("nan")], schema))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(-1e4, 1e4, allow_nan=False, width=32), min_size=1, max_size=40))
def test_series_summaries_match_numpy(spark, values):
    row = spark.createDataFrame([(values,)], "a array<float>").select(
        array_mean("a").alias("m"), array_std("a").alias("s")).first()
    data = np.asarray(values, dtype=np.float32).astype(np.float64)
    assert row["m"] == pytest.approx(float(np.mean(data)), rel=1e-9, abs=1e-9)
    assert row["s"] == pytest.approx(float(np.std(data)), rel=1e-7, abs=1e-7)


@pytest.mark.parametrize("matrix, expected", [
    ([[1.0, 10.0], [3.0, 30.0]], (2.0, 20.0)),
    ([[1.0, 10.0], [3.0]], (2.0, 10.0)),
    ([], (None, None)),
    (None, (None, None)),
    ([[1.0, None], None, [3.0, 5.0, 99.0]], (2.0, 5.0)),
])
def test_matrix_column_means(spark, matrix, expected):
    df = spark.createDataFrame([(matrix,)], "m array<array<float>>")
    row = df.select(matrix_column_mean("m", 0).alias("a"), matrix_column_mean("m", 1).alias("b")
                    ).first()
    assert (row["a"], row["b"]) == expected


@pytest.mark.parametrize("terms, expected", [
    (["a", "b"], "b"), (["a"], None), ([], None), (None, None), (["x", " B ", "c"], " B "),
])
def test_pick_second_term(spark, terms, expected):
    assert _one(spark, pick_term("t"), terms, "t array<string>") == expected


def test_random_split_is_disjoint_exhaustive_and_near_weights(spark, data_root):
    import os

    from clusterkit.queries.features import split_train_test_random
    from clusterkit.sources.tables import songs

    folder = os.path.join(data_root, "sf0.1")
    rows = split_train_test_random(spark, folder).collect()
    keys = songs(spark, folder).where(F.col("filename").isNotNull()).count()
    assert len(rows) == keys
    n_train = sum(1 for r in rows if r["split"] == "train")
    assert abs(n_train - 0.8 * keys) <= 4 * math.sqrt(0.16 * keys) + 1
    assert {r["split"] for r in rows} <= {"train", "test"}
