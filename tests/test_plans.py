"""Plan shape, approximate statistics against exact counts, and text-vector laws."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterkit.operators.featurize import featurize
from clusterkit.operators.quality import dedupe, duplicate_keys
from clusterkit.queries import quality as qq
from clusterkit.queries import text as qt
from clusterkit.schema import MODEL_INPUTS
from clusterkit.sources.tables import feature_rows, songs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_featurize_is_one_narrow_stage(spark, sf001):
    plan = _plan(featurize(songs(spark, sf001)))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Generate") == 1


def test_featurize_pushes_hotness_filter_to_scan(spark, sf001):
    plan = _plan(featurize(songs(spark, sf001)))
    assert "PushedFilters: [IsNotNull(artist_hotttnesss), Not(EqualTo(artist_hotttnesss,0.0))]" \
        in plan


def test_dedupe_treats_nan_and_null_as_equal(spark):
    # Made-up rows: two NaN repeats, two NULL repeats, one differing copy, a NULL key.
    rows = [("a", float("nan"), [1.0]), ("a", float("nan"), [1.0]), ("b", None, None),
            ("b", None, None), ("b", 1.0, None), (None, 1.0, None)]
    df = spark.createDataFrame(rows, "filename string, x float, s array<float>")
    assert dedupe(df).count() == 3
    got = {r["filename"]: (r["n_rows"], r["n_versions"]) for r in duplicate_keys(df).collect()}
    assert got == {"a": (2, 1), "b": (3, 2)}


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["column"]: r["approx_distinct"] for r in
           qq.approx_distinct_counts(spark, sf001).collect()}
    exact = songs(spark, sf001).agg(*[F.countDistinct(c).alias(c) for c in got]).first()
    for c, v in got.items():
        assert abs(v - exact[c]) <= 0.05 * exact[c]


def test_approx_quantiles_rank_bounds(spark, sf001):
    rows = qq.approx_feature_quantiles(spark, sf001).collect()
    assert len(rows) == len(MODEL_INPUTS) * 5
    data = feature_rows(spark, sf001).select(*MODEL_INPUTS).toPandas()
    n = len(data)
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["q"], r["value"]))
    for feature, pairs in by_feature.items():
        values = np.sort(data[feature].to_numpy(dtype=float))
        assert [v for _, v in sorted(pairs)] == sorted(v for _, v in pairs)
        for q, v in pairs:
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_terms_bounds(spark, sf001):
    got = {r["term"]: r["approx_rows"] for r in qq.approx_frequent_terms(spark, sf001).collect()}
    lists = [r["artist_terms"] for r in songs(spark, sf001).select("artist_terms").collect()
             if r["artist_terms"] is not None]
    n = len(lists)
    exact = Counter(t for terms in lists for t in set(terms))
    for term, count in exact.items():
        if count >= 0.011 * n:
            assert term in got
        if count < 0.009 * n:
            assert term not in got
    for term, count in got.items():
        assert abs(count - exact[term]) <= 0.001 * n + 1e-9


def test_title_vectors_laws(spark, sf001):
    rows = qt.embed_titles(spark, sf001).collect()
    tokens = {r["filename"]: r["t"] for r in songs(spark, sf001).select(
        "filename", F.lower("title").alias("t")).collect()}
    seen = {}
    for r in rows:
        vec = r["title_vec"]
        if tokens.get(r["filename"]) is None:
            continue
        assert vec is not None and len(vec) == 100
        key = tokens[r["filename"]]
        if key in seen:
            assert np.allclose(seen[key], vec)
        seen[key] = vec


def test_tokenized_fields(spark, sf001):
    out = qt.tokenize_text_fields(spark, sf001)
    assert out.columns == ["filename", "artist_id_words", "artist_name_words", "title_words"]
    assert out.count() == songs(spark, sf001).count()


@pytest.mark.parametrize("column", ["similar_vec"])
def test_similar_artist_vectors(spark, sf001, column):
    rows = qt.embed_similar_artists(spark, sf001).collect()
    lists = {r["filename"]: r["similar_artists"] for r in
             songs(spark, sf001).select("filename", "similar_artists").collect()}
    for r in rows:
        src = lists.get(r["filename"])
        if src is None:
            continue
        if len(src) == 0:
            assert r[column] == [0.0] * 100


def test_decoding_is_one_narrow_arrow_stage(spark, sf001):
    from clusterkit.sources.songfile import decode_song_files
    from clusterkit.sources.tables import song_files

    plan = _plan(decode_song_files(song_files(spark, sf001)))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan
    assert "EndsWith(path" in plan


def test_listing_does_not_read_file_bytes(spark, sf001):
    from clusterkit.queries import ingest as qi

    plan = _plan(qi.scan_song_files(spark, sf001))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_terms_limit_groups_before_the_shuffle(spark):
    from clusterkit.operators.terms import top_terms

    df = spark.createDataFrame([("a", 0), ("b", 1)], "artist_terms string, cluster int")
    plan = _plan(top_terms(df, 6))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan


def test_version_counts_shuffle_fingerprints_not_arrays(spark, sf001):
    plan = _plan(qq.duplicate_filenames(spark, sf001))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges and all("segments_timbre" not in line for line in exchanges)
