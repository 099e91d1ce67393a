"""Copies and neighbours of songs against plain Python versions. All rows are made up."""

import numpy as np
import pyarrow as pa
import pytest
from clusterkit.operators.copies import song_copies


def test_copies_equal_brute_force_union(spark):
    rng = np.random.default_rng(2)
    pick = lambda n, most: [None if i % 7 == 0 else "" if i % 11 == 0 else f"{i % most} " for i in rng.integers(0, 10 * most, n)]
    n = 600
    rows = list(zip([f"f{i}" if i % 50 else None for i in rng.permutation(n)], pick(n, 900), pick(n, 700), pick(n, 900)))
    rows += [(f"hot{i}", None, "one song", "7 ") for i in range(60)] + [("f1", "x", "y", "z"), ("é", "x", None, None)]
    rows += [(f"chain{i}", f"t{i // 2}", f"s{(i + 1) // 2}", None) for i in range(40)] + rows[:20]
    parent = {name: name for name, *_ in rows if name is not None}

    def root(name):
        while parent[name] != name:
            name = parent[name]
        return name

    holder = {}
    for name, *ids in rows:
        for kind, value in enumerate(ids):
            if name is not None and value:
                a, b = sorted((root(name), root(holder.setdefault((kind, value), name))))
                parent[b] = a
    songs = [root(name) for name in parent]
    expected = {(name, root(name), songs.count(root(name))) for name in parent}
    df = spark.createDataFrame(rows, "filename string, track_id string, song_id string, audio_md5 string")
    got = song_copies(df).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert song_copies(df.limit(0)).count() == 0


def _true_neighbours(rows, k):
    names = sorted({name for name, _ in rows})
    vectors = np.array([v for _, v in rows])
    of = np.array([names.index(name) for name, _ in rows])
    out = {}
    for i, name in enumerate(names):
        squares = ((vectors[:, None] - vectors[of == i]) ** 2).sum(axis=2).min(axis=1)
        least = np.full(len(names), np.inf)
        np.minimum.at(least, of, squares)
        least[i] = np.inf
        out[name] = (dict(zip(names, np.sqrt(least))), np.sort(np.sqrt(least))[min(k, len(names) - 1) - 1])
    return out


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(6)
    rows = [(f"s{i}", v.tolist()) for i, v in enumerate(rng.normal(size=(900, 5)))]
    rows += [(f"same{i}", [0.5] * 5) for i in range(300)]
    rows += [("versions", (np.full(5, 3.0) + 0.001 * v).tolist()) for v in rng.normal(size=(200, 5))]
    return rows + [("s5", [9.0] * 5)] + rows[:30]
