"""Estimated years, typical timbres and word vectors: laws that hold for any fit."""

import numpy as np
from pyspark.sql import functions as F
from clusterkit.operators.timbre import count_timbre_codes
from clusterkit.operators.years import estimate_years
from clusterkit.queries import models as qm


def test_years_are_learnt_from_sound(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(300):
        a, b = map(float, rng.normal(size=2))
        rows.append((i, "trainSet" if i % 4 else "testSet", 0 if i % 3 == 0 else int(1990 + 5 * a - 2 * b), a, b))
    rows += [(300, "trainSet", 3000, float("inf"), 0.0), (301, "testSet", 0, 1e9, 0.0), (302, "testSet", 5, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "i int, split_set string, year int, a double, b double")
    got = {r["i"]: r["estimated_year"] for r in estimate_years(df, ["a", "b"]).collect()}
    learnt = [year for _, split, year, a, _ in rows if split == "trainSet" and year and a < 1e300]
    assert got[300] is None and got[301] == max(learnt)
    assert all(abs(got[i] - (1990 + 5 * a - 2 * b)) < 1.5 or got[i] in (min(learnt), max(learnt))
               for i, _, _, a, b in rows[:300])
    nothing = estimate_years(df.where("year = 0"), ["a", "b"]).collect()
    assert len(nothing) > 90 and {r["estimated_year"] for r in nothing} == {None}


def test_estimated_years_keep_rows_and_beat_the_mean(spark, sf001, bag):
    got, given = qm.estimate_years(spark, sf001), spark.read.parquet(f"{sf001}/feature_rows.parquet")
    keys = ["filename", "split_set", "year"]
    assert bag(got.select(keys).collect()) == bag(given.select(keys).collect())
    known = got.where("split_set = 'trainSet' AND year != 0").toPandas()
    assert ((known["estimated_year"] - known["year"])**2).mean() < known["year"].var(ddof=0)


def test_timbre_codes_count_the_nearest_segments(spark, sf001):
    got = qm.timbre_codes(spark, sf001).toPandas()
    centres = {code: tuple(centre) for code, centre in zip(got["code"], got["centre"])}
    assert all(tuple(c) == centres[k] for k, c in zip(got["code"], got["centre"])) and len(centres) <= 64
    songs = spark.read.parquet(f"{sf001}/tracks.parquet").where("filename IS NOT NULL").select(
        "filename", "segments_timbre").collect()
    segments = []
    for song in songs:
        for s in song["segments_timbre"] or []:
            if s is not None and len(s) >= 12 and None not in s[:12] and np.isfinite(s[:12]).all():
                segments.append((song["filename"], s[:12]))
    codes, points = np.array(list(centres)), np.array(list(centres.values()))
    values = np.array([s for _, s in segments])
    nearest = codes[((values[:, None] - points)**2).sum(axis=2).argmin(axis=1)]
    split = dict(zip(got["filename"], got["split"]))
    train = np.array([split[name] == "trainSet" for name, _ in segments])
    assert got["n_segments"].sum() == len(segments)
    assert got.groupby("code")["n_segments"].sum().to_dict() == dict(zip(*np.unique(nearest, return_counts=True)))
    for code, centre in centres.items():
        own = values[train & (nearest == code)]
        assert not len(own) or np.linalg.norm(own.mean(axis=0) - centre) <= 3


def test_odd_timbre_matrices(spark):
    low, high = [0.0] * 12, [9.0] * 14
    rows = [("a", [low, high, low]), ("a", [low, high, low]), ("b", None), ("c", []),
            ("d", [None, [1.0], [float("nan")] * 12, [None] * 12, high])]
    df = spark.createDataFrame(rows, "filename string, segments_timbre array<array<float>>")
    got = sorted((r["filename"], r["centre"][0], r["n_segments"])
                 for r in count_timbre_codes(df, F.col("filename") != "d").collect())
    assert got == [("a", 0.0, 2), ("a", 0.0, 2), ("a", 9.0, 1), ("a", 9.0, 1), ("d", 9.0, 1)]
    assert count_timbre_codes(df, F.lit(False)).count() == 0
