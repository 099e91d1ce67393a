"""Term prediction, input sets and text inputs: the laws that hold for any fit."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterkit.operators.prediction import TermModel, shares_right
from clusterkit.operators.terms import term_drift
from clusterkit.queries import models as qm


@pytest.fixture(scope="module")
def features(spark, sf001):
    return spark.read.parquet(f"{sf001}/feature_rows.parquet").toPandas()


def _scaled(frame, inputs):
    values = frame[list(inputs)].to_numpy(float)
    train = values[(frame["split_set"] == "trainSet").to_numpy()]
    low, high = train.min(axis=0), train.max(axis=0)
    return np.where(high > low, (values - low) / np.where(high > low, high - low, 1), 0.5)


def test_predictions_keep_their_laws(spark, sf001, features):
    got = qm.predict_terms(spark, sf001).toPandas()
    count = lambda frame, term: Counter(zip(frame["filename"], frame["split_set"], frame[term]))
    assert count(got, "term") == count(features, "artist_terms")
    shares = features[features["split_set"] == "trainSet"]["artist_terms"].value_counts(normalize=True)
    assert set(got["predicted_term"]) <= set(shares.index)
    assert ((0 <= got["p_term"]) & (got["p_term"] <= got["p_predicted"]) & (got["p_predicted"] <= 1)).all()
    assert (got[~got["term"].isin(shares.index)]["p_term"] == 0).all()
    loss = -np.log(got[got["split_set"] == "trainSet"]["p_term"]).mean()
    assert loss < -(shares * np.log(shares)).sum()


def test_terms_that_follow_from_sound_are_learnt(spark):
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(0)
    rows = [("testSet" if i % 4 == 0 else "trainSet", "abc"[i % 3] if i != 8 else "unseen",
             Vectors.dense(rng.normal(size=2) * 0.05 + [i % 3, (i % 3) ** 2])) for i in range(600)]
    df = spark.createDataFrame(rows, ["split_set", "artist_terms", "features"])
    train = df.where("split_set = 'trainSet'")
    shares = shares_right(TermModel.fit(train, reg_param=1e-4).predict(df)).first()
    assert shares["test_rows"] == 150 and shares["model"] > 0.98 and shares["most_frequent_term"] < 0.4
    one = TermModel.fit(train.where("artist_terms = 'a'")).predict(df)
    assert {tuple(r) for r in one.select("predicted_term", "p_predicted").distinct().collect()} == {("a", 1.0)}
    assert one.where("(artist_terms = 'a') != (p_term = 1)").count() == 0


def test_term_drift_equals_plain_counts(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.integers(0, 2)), f"t{int(rng.integers(0, 12))}", "trainSet" if i % 3 else "testSet") for i in range(400)]
    rows += [(2, "only train", "trainSet")]
    got = term_drift(spark.createDataFrame(rows, "cluster int, artist_terms string, split_set string")).collect()
    counts, sizes = Counter(rows), Counter((c, split) for c, _, split in rows)
    expected = set()
    for c in range(3):
        ranks = {split: {t: i for i, t in enumerate(sorted((t for own, t, s in counts if (own, s) == (c, split)),
                                                          key=lambda t: (-counts[c, t, split], t)), 1)}
                 for split in ("trainSet", "testSet")}
        for term in {t for own in ranks.values() for t, rank in own.items() if rank <= 6}:
            n = [counts[c, term, split] for split in ranks]
            expected.add((c, term, *n, *(own.get(term) for own in ranks.values()),
                          *(x / sizes[c, split] if sizes[c, split] else None for x, split in zip(n, ranks))))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_songs_are_clustered_with_text(spark, sf001):
    got = qm.cluster_songs_with_text(spark, sf001)
    rows = got.collect()
    assert len(rows) > 0 and all(len(r["numbers"]) == 49 and len(r["text"]) == 400 and 0 <= r["cluster"] < 4 for r in rows)
    assert not any(math.isinf(x) for r in rows for x in r["numbers"])
