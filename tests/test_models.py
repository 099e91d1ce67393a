"""Scaling, k-means, silhouette, PCA and term reports on small built rows and on the tables."""

import itertools

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from clusterkit.operators.clustering import fit_kmeans
from clusterkit.operators.projection import covariance_matrix, fit_pca
from clusterkit.operators.scaling import FeatureRanges
from clusterkit.operators.silhouette import mean_distances, mean_silhouette, with_silhouette
from clusterkit.operators.terms import crosstab, top_terms, top_terms_grid
from clusterkit.plans import find_k
from clusterkit.plans.clusters import cluster_and_project, cluster_features, scale_features
from clusterkit.queries import models as qm
from clusterkit.schema import MODEL_INPUTS, SPLIT_SET, TRAIN_SET
from clusterkit.sources.tables import feature_rows


def _points(spark, rows, cluster=True):
    schema = "filename string, scaled array<double>" + (", cluster int" if cluster else "")
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("features", array_to_vector("scaled"))


def test_minmax_scaling_unclipped_and_constant(spark):
    train = spark.createDataFrame([(0.0, 7.0), (10.0, 7.0)], "a double, b double")
    ranges = FeatureRanges.fit(train, ["a", "b"])
    test = spark.createDataFrame([(20.0, 9.0), (-5.0, 7.0)], "a double, b double")
    got = [r["s"] for r in test.select(ranges.scaled_array("s")).collect()]
    assert got == [[2.0, 0.5], [-0.5, 0.5]]


def test_scaling_rejects_nan_inputs(spark):
    train = spark.createDataFrame([(0.0,), (1.0,)], "a double")
    ranges = FeatureRanges.fit(train, ["a"])
    bad = spark.createDataFrame([(float("nan"),)], "a double")
    with pytest.raises(Exception):
        bad.select(ranges.scaled_array("s")).collect()


def _brute_silhouette(points, labels):
    points = np.asarray(points, dtype=float)
    labels = np.asarray(labels)
    out = []
    for i, x in enumerate(points):
        d = ((points - x) ** 2).sum(axis=1)
        own = labels == labels[i]
        n_own = own.sum()
        if n_own == 1:
            out.append(0.0)
            continue
        a = d[own].sum() / (n_own - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return out


def test_silhouette_known_value(spark):
    df = _points(spark, [("a", [0.0, 0.0], 0), ("b", [0.0, 1.0], 0), ("c", [10.0, 0.0], 1)])
    got = mean_silhouette(df, width=2).first()["silhouette"]
    assert got == pytest.approx(0.660033, abs=1e-6)


def test_silhouette_matches_brute_force_and_mllib(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.3, size=(12, 3)) for c in (0.0, 2.0, 5.0)])
    labels = [0] * 12 + [1] * 12 + [2] * 11 + [3]
    rows = [(f"k{i}", [float(v) for v in p], labels[i]) for i, p in enumerate(pts)]
    df = _points(spark, rows)
    got = {r["filename"]: r["silhouette"] for r in with_silhouette(df, width=3).collect()}
    want = _brute_silhouette(pts, labels)
    for i in range(len(rows)):
        assert got[f"k{i}"] == pytest.approx(want[i], abs=1e-9)
    mllib = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                distanceMeasure="squaredEuclidean").evaluate(df)
    assert mean_silhouette(df, width=3).first()["silhouette"] == pytest.approx(mllib, abs=1e-9)


def test_single_cluster_silhouette(spark):
    from clusterkit.operators.silhouette import mean_silhouette_value

    df = _points(spark, [("a", [0.0], 0), ("b", [1.0], 0)])
    assert mean_silhouette(df, width=1).first()["silhouette"] is None
    assert mean_silhouette_value(df) is None
    with pytest.raises(ValueError):
        mean_silhouette(df, width=1, single_cluster="error")
    with pytest.raises(ValueError):
        mean_silhouette_value(df, single_cluster="error")
    two = _points(spark, [("a", [0.0, 0.0], 0), ("b", [0.0, 1.0], 0), ("c", [10.0, 0.0], 1)])
    assert mean_silhouette_value(two) == pytest.approx(0.660033, abs=1e-6)


def test_kmeans_with_fewer_points_than_k(spark):
    df = _points(spark, [("a", [0.0, 0.0]), ("b", [5.0, 5.0]), ("c", [9.0, 0.0]),
                         ("d", [9.0, 0.0])], cluster=False)
    model = fit_kmeans(df, k=5)
    assert len(model.non_empty) == 3
    assigned = model.assign(df)
    by_key = {r["filename"]: r["cluster"] for r in assigned.collect()}
    assert by_key["a"] == 0 and by_key["c"] == by_key["d"]


def test_kmeans_laws_on_feature_rows(spark, sf001):
    fitted = cluster_features(feature_rows(spark, sf001), k=4, seed=123)
    rows = fitted.train.select("filename", "scaled", "cluster").collect()
    centres = np.array(fitted.model.centres)
    x = np.array([r["scaled"] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    nearest = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).all()
    firsts = [min(r["filename"] for r in rows if r["cluster"] == c)
              for c in sorted(set(labels))]
    assert firsts == sorted(firsts)
    for c in set(labels):
        assert np.allclose(x[labels == c].mean(axis=0), centres[c], atol=1e-4)


def test_pca_matches_numpy_eigh(spark, sf001):
    _, scaled = scale_features(feature_rows(spark, sf001))
    train = scaled.where(F.col(SPLIT_SET) == TRAIN_SET)
    comps = fit_pca(train, k=3)
    x = np.array([r["scaled"] for r in train.select("scaled").collect()])
    cov = np.cov(x, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    for i in range(3):
        v = vectors[:, order[i]]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        assert np.allclose(comps.vectors[i], v, atol=1e-6)
        assert comps.variance_share[i] == pytest.approx(values[order[i]] / values.sum(), abs=1e-9)
    assert np.allclose(covariance_matrix(train), cov, atol=1e-10)


def test_both_fits_share_one_pass_over_the_features(spark, sf001):
    features = feature_rows(spark, sf001)
    rows = features.collect()
    rows += [rows[0], rows[0], type(rows[0])(*[None, *rows[1][1:]])]  # a repeated row, and one without filename
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), features.schema)
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    fitted, comps = cluster_and_project(table)
    assert read.value == 2 * len(rows)  # for the ranges, and for the scaled rows
    plain = spark.createDataFrame(rows, features.schema).repartition(1)
    train = scale_features(plain)[1].where(F.col(SPLIT_SET) == TRAIN_SET)
    assert np.allclose(comps.vectors, fit_pca(train).vectors)
    assert sum(fitted.model.train_sizes) == fitted.train.count() == train.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= persisted


def test_pca_3d_places_repeated_and_nameless_songs(spark, sf001, tmp_path):
    features = feature_rows(spark, sf001)
    song = features.where(F.col(SPLIT_SET) == TRAIN_SET).orderBy("filename").limit(1)
    extra = song.unionAll(song.withColumn("filename", F.lit(None).cast("string")))
    features.unionAll(extra).write.parquet(f"{tmp_path}/feature_rows.parquet")
    got = qm.pca_3d(spark, str(tmp_path)).collect()
    name = song.first()["filename"]
    same = {tuple(r)[1:] for r in got if r["filename"] in (name, None)}
    assert len(got) == features.where(F.col(SPLIT_SET) == TRAIN_SET).count() + 2
    assert [r["filename"] for r in got].count(name) == 2 and len(same) == 1


def test_pca_2d_equals_first_two_of_3d(spark, sf001):
    two = {r["filename"]: (r["pc1"], r["pc2"]) for r in qm.pca_2d(spark, sf001).collect()}
    three = {r["filename"]: (r["pc1"], r["pc2"]) for r in qm.pca_3d(spark, sf001).collect()}
    assert two.keys() == three.keys()
    for k in two:
        assert two[k] == pytest.approx(three[k])


def test_top_terms_ties_and_grid(spark):
    rows = [("b", 0), ("b", 0), ("a", 0), ("a", 0), ("c", 0), ("z", 1)]
    df = spark.createDataFrame(rows, "artist_terms string, cluster int")
    top = top_terms(df, 6)
    got = [(r["cluster"], r["rank"], r["term"], r["n_rows"])
           for r in top.orderBy("cluster", "rank").collect()]
    assert got == [(0, 1, "a", 2), (0, 2, "b", 2), (0, 3, "c", 1), (1, 1, "z", 1)]
    grid = top_terms_grid(spark, top, 4, 6).collect()
    assert [r["rank"] for r in grid] == [1, 2, 3, 4, 5, 6]
    assert grid[0]["cluster_0"] == "a" and grid[0]["cluster_2"] is None
    assert grid[3]["cluster_0"] is None


def test_crosstab_sums(spark):
    rows = [("x", 0), ("x", 2), ("y", 2), ("y", 2)]
    df = spark.createDataFrame(rows, "artist_terms string, cluster int")
    got = {r["term"]: tuple(r)[1:] for r in crosstab(df, 4).collect()}
    assert got == {"x": (1, 0, 1, 0), "y": (0, 0, 2, 0)}


def test_cluster_reports_are_consistent(spark, sf001):
    sizes = qm.cluster_sizes(spark, sf001).collect()
    rows = feature_rows(spark, sf001).groupBy(SPLIT_SET).count().collect()
    totals = {r[SPLIT_SET]: r["count"] for r in rows}
    for split, n in totals.items():
        assert sum(r["n_rows"] for r in sizes if r[SPLIT_SET] == split) == n
    per = qm.silhouette_per_cluster(spark, sf001).collect()
    assert sum(r["n_rows"] for r in per) == totals[TRAIN_SET]
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in per)


def test_multi_start_chooses_lowest_cost(spark, sf001):
    rows = qm.kmeans_multi_start(spark, sf001).collect()
    assert [r["seed"] for r in rows] == [123, 124, 125, 126, 127]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["training_cost"] == min(r["training_cost"] for r in rows)


def test_fit_ranges_ignore_test_rows(spark, sf001):
    ranges = {r["feature"]: (r["min"], r["max"]) for r in
              qm.fit_feature_ranges(spark, sf001).collect()}
    assert list(ranges) == MODEL_INPUTS
    train = feature_rows(spark, sf001).where(F.col(SPLIT_SET) == TRAIN_SET)
    row = train.agg(F.min("year"), F.max("year")).first()
    assert ranges["year"] == (float(row[0]), float(row[1]))


def test_all_pairs_of_cluster_ids_are_distinct(spark, sf001):
    centres = qm.kmeans_fit(spark, sf001).collect()
    by_cluster = {}
    for r in centres:
        by_cluster.setdefault(r["cluster"], []).append(r["centre"])
    for a, b in itertools.combinations(by_cluster.values(), 2):
        assert a != b


def test_feature_pipeline_scales_like_feature_ranges(spark, sf001):
    from pyspark.ml.functions import vector_to_array

    from clusterkit.operators.scaling import feature_pipeline

    rows = feature_rows(spark, sf001)
    train = rows.where(F.col(SPLIT_SET) == TRAIN_SET)
    model = feature_pipeline().fit(train)
    via_pipeline = {r["filename"]: r["v"] for r in model.transform(rows).select(
        "filename", vector_to_array("features").alias("v")).collect()}
    _, scaled = scale_features(rows)
    for r in scaled.select("filename", "scaled").collect():
        assert np.allclose(via_pipeline[r["filename"]], r["scaled"], atol=1e-12)


def test_group_mean_and_preview(spark):
    from clusterkit.operators.featurize import group_mean, preview_rows

    rows = [("b", 1.0, None), ("a", 2.0, 4), ("a", None, 6), ("c", 5.0, 1)]
    df = spark.createDataFrame(rows, "filename string, x double, y int")
    got = {r["filename"]: (r["avg_x"], r["avg_y"]) for r in group_mean(df).collect()}
    assert got == {"a": (2.0, 5.0), "b": (1.0, None), "c": (5.0, 1.0)}
    assert [r["filename"] for r in preview_rows(df, n=2).collect()] == ["a", "a"]


def test_profile_means_lie_within_train_ranges(spark, sf001):
    ranges = {r["feature"]: (r["min"], r["max"]) for r in
              qm.fit_feature_ranges(spark, sf001).collect()}
    rows = qm.cluster_feature_profile(spark, sf001).collect()
    assert {r["feature"] for r in rows} == set(MODEL_INPUTS)
    for r in rows:
        lo, hi = ranges[r["feature"]]
        assert lo - 1e-9 <= r["mean"] <= hi + 1e-9


def test_crosstab_totals_match_train_rows(spark, sf001):
    rows = qm.term_cluster_crosstab(spark, sf001).collect()
    train = feature_rows(spark, sf001).where(F.col(SPLIT_SET) == TRAIN_SET)
    per_term = {r["artist_terms"]: r["count"] for r in train.groupBy("artist_terms").count()
                .collect()}
    assert {r["term"]: sum(tuple(r)[1:]) for r in rows} == per_term


def test_components_are_orthonormal_and_shares_decrease(spark, sf001):
    loadings = qm.pca_loadings(spark, sf001).collect()
    m = np.zeros((3, len(MODEL_INPUTS)))
    for r in loadings:
        m[r["component"] - 1, r["slot"]] = r["loading"]
    assert np.allclose(m @ m.T, np.eye(3), atol=1e-9)
    shares = [r["variance_share"] for r in
              sorted(qm.pca_explained_variance(spark, sf001).collect(), key=lambda r: r[0])]
    assert shares == sorted(shares, reverse=True) and sum(shares) <= 1 + 1e-12


def test_cost_sweep_is_non_negative(spark, sf001):
    rows = qm.kmeans_cost_by_k(spark, sf001).collect()
    assert [r["k"] for r in rows] == [3, 4, 5, 6, 7, 8, 9, 10, 15, 20, 30]
    assert all(r["training_cost"] >= 0 for r in rows)


def _brute_ari(a, b):
    from collections import Counter
    from math import comb

    n = len(a)
    index = sum(comb(c, 2) for c in Counter(zip(a, b)).values())
    sa = sum(comb(c, 2) for c in Counter(a).values())
    sb = sum(comb(c, 2) for c in Counter(b).values())
    expected = sa * sb / comb(n, 2)
    maximum = (sa + sb) / 2
    return 1.0 if maximum == expected else (index - expected) / (maximum - expected)


@pytest.mark.parametrize("a, b", [
    ([0, 0, 1, 1, 2, 2], [1, 1, 0, 0, 2, 2]),
    ([0, 0, 0, 1, 1, 1, 2], [0, 0, 1, 1, 2, 2, 2]),
    ([0, 0, 0, 0], [0, 0, 0, 0]),
    ([0, 1, 2, 3, 0, 1], [0, 0, 1, 1, 2, 2]),
])
def test_adjusted_rand_index_matches_brute_force(spark, a, b):
    from clusterkit.operators.clustering import adjusted_rand_index

    df = spark.createDataFrame(list(zip(a, b)), "a int, b int")
    got = adjusted_rand_index(df, "a", "b").first()["adjusted_rand_index"]
    assert got == pytest.approx(_brute_ari(a, b), abs=1e-12)


def test_term_lift(spark):
    from clusterkit.operators.terms import term_lift

    rows = [("x", 0), ("x", 0), ("y", 0), ("y", 1), ("y", 1), ("y", 1)]
    df = spark.createDataFrame(rows, "artist_terms string, cluster int")
    got = {(r["cluster"], r["term"]): (r["n_rows"], r["lift"]) for r in term_lift(df).collect()}
    assert got[(0, "x")] == (2, pytest.approx((2 / 3) / (2 / 6)))
    assert got[(1, "y")] == (3, pytest.approx(1.0 / (4 / 6)))


def test_cluster_stability_runs(spark, sf001):
    rows = qm.cluster_stability(spark, sf001).collect()
    assert [r["seed"] for r in rows] == [124, 125, 126, 127]
    assert all(-1.0 <= r["adjusted_rand_index"] <= 1.0 + 1e-12 for r in rows)


def test_per_cluster_sweep_agrees_with_sweep(spark, sf001):
    per = qm.silhouette_by_k_per_cluster(spark, sf001).collect()
    sweep = {r["k"]: r["silhouette"] for r in qm.k_sweep_query(spark, sf001).collect()}
    n_train = feature_rows(spark, sf001).where(F.col(SPLIT_SET) == TRAIN_SET).count()
    for k, overall in sweep.items():
        rows = [r for r in per if r["k"] == k]
        assert sum(r["n_rows"] for r in rows) == n_train
        weighted = sum(r["n_rows"] * r["silhouette"] for r in rows) / n_train
        assert weighted == pytest.approx(overall, abs=1e-9)


def test_per_cluster_sweep_keeps_only_keys_and_vectors(spark, sf001, monkeypatch):
    kept, fit = [], find_k.fit_kmeans
    monkeypatch.setattr(find_k, "fit_kmeans", lambda train, **how: kept.append(train.columns) or fit(train, **how))
    rows = find_k.k_sweep_by_cluster(feature_rows(spark, sf001), ks=(3,)).collect()
    assert len(rows) == 3 and kept == [["filename", "features"]]


def test_mean_distances_of_incomplete_arrays_are_null(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, None],), (None,), ([1.0],)], "x array<double>")
    got = df.select(mean_distances(F.col("x"), [[0.0, 0.0], [1.0, 1.0]], [0.5, 2.0])).collect()
    assert [r[0] for r in got] == [[5.5, 1.0], [None, None], [None, None], [None, None]]
