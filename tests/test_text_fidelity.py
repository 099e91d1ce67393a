"""Text, counts and row versions that must come through unchanged. All rows are made up."""

import pytest
from pyspark.sql import functions as F
from clusterkit.operators.approx import frequent_terms
from clusterkit.operators.quality import dedupe, duplicate_keys
from clusterkit.sources.formats import (
    read_feature_split, read_report, write_feature_splits, write_report,
)

ODD_TEXTS = ["", " padded ", "line\nbreak", 'quo"te', "back\\slash", "comma, too", "007", None]


def test_every_frequent_term_is_listed(spark):
    lists = spark.range(50).select(F.expr("transform(sequence(1, 300), i -> concat('t', i))")
                                   .alias("artist_terms"))
    got = frequent_terms(lists).collect()
    assert len(got) == 300
    assert {r["approx_rows"] for r in got} == {50}


def test_feature_text_survives_csv_and_rows_are_counted(spark, tmp_path):
    rows = [(f"f{i}", text, "trainSet" if i % 2 else "testSet") for i, text in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "filename string, artist_terms string, split_set string")
    assert write_feature_splits(df, str(tmp_path)) == len(rows)
    got = [(r["filename"], r["artist_terms"], label) for label in ("trainSet", "testSet")
           for r in read_feature_split(spark, str(tmp_path), label, df.drop("split_set").schema).collect()]
    assert sorted(got) == sorted(rows)


def test_report_keeps_text_and_order_over_several_files(spark, tmp_path):
    rows = [(text, i) for i, text in enumerate(ODD_TEXTS) if text is not None]
    df = spark.createDataFrame(rows, "name string, n int")
    write_report(df, str(tmp_path / "r"), ["n"], one_file=False)
    assert sorted(map(tuple, read_report(spark, str(tmp_path / "r"), "name string, n int").collect()),
                  key=lambda r: r[1]) == rows


@pytest.mark.parametrize("one, other", [
    ((None, None, None), ([], None, None)),
    ((None, [5.0], None), ([5.0], None, None)),
    (([None, 5.0], None, None), ([5.0, None], None, None)),
    ((None, None, [[1.0, 2.0], [3.0]]), (None, None, [[1.0], [2.0, 3.0]])),
])
def test_rows_that_differ_in_layout_are_versions(spark, one, other):
    df = spark.createDataFrame([("a", *one), ("a", *other)],
                               "filename string, x array<double>, y array<double>, m array<array<double>>")
    assert tuple(duplicate_keys(df).first()) == ("a", 2, 2)
    assert dedupe(df).count() == 2


def test_surviving_copy_keeps_negative_zero(spark):
    df = spark.createDataFrame([("a", -0.0), ("a", -0.0)], "filename string, x double")
    assert [str(r["x"]) for r in dedupe(df).collect()] == ["-0.0"]
