"""Choosing documents and vectors, against plain Python versions. All rows are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterkit.llm.checksums import PrefixChecksums
from clusterkit.llm.cover_tree import CoverTree
from clusterkit.llm.hard_negatives import hard_negatives
from clusterkit.llm.importance import Resemblance, draw_documents, draw_ranks
from clusterkit.llm.quality_rules import TimedRule, cascade, judged, measured, order_rules

TEXTS = [None, "", " \n\t", "one", "one two three four", "a b c d e f", "a b c d e a b c d e x",
         "x " * 50, "Same line here\nsame line here\nSame line here\n\n \n", "#tag $5 & <b> 100%",
         "É été \x0bcôté\x1cfin\x00end", "Ab-c'd 12.5 ÀB z", "w1 w2 w3 w4 w5 " + "u v " * 9 + "w1 w2 w3 w4 w5",
         " ".join(f"word{i % 37}" for i in range(3000)), " ".join(f"long{i}" for i in range(60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i}", -i) for i, text in enumerate(TEXTS * 8)] + [(None, "no id " * 20, None, 1), (3, TEXTS[13], "s", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, score long").repartition(4).cache()


def test_checksums_of_any_stretch():
    rng = np.random.default_rng(1)
    for size in (0, 1, 31, 32, 33, 5000):
        raw = rng.integers(0, 256, size).astype(np.uint8)
        starts, stops = np.sort(rng.integers(0, size + 1, (2, 200)), axis=0)
        expected = [zlib.crc32(raw[i:j].tobytes()) for i, j in zip(starts, stops)]
        assert PrefixChecksums(raw).of(starts, stops).tolist() == expected


def _features(text, most_words):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
                        for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most_words", [1, 3])
def test_draw_equals_plain_version(spark, docs, most_words):
    target = ["word1 word2 WORD3 une été", None, "a b c"]
    model = Resemblance.fit(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                            most_words=most_words, buckets=500)
    rows = docs.collect()
    s, t = (Counter(f for text in texts for f in _features(text, most_words)[1])
            for texts in ([r["text"] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    expected = []
    for row in rows:
        n_words, found = _features(row["text"], most_words)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()[:8], 16)
        expected.append([row["doc_id"], n_words, len(found), weight,
                         weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(long_enough[:30 * len(long_enough) // 100], start=1):
        row[5] = rank
    drawn = draw_ranks(docs, model, percent=30)
    assert Counter(map(tuple, drawn.collect())) == Counter(map(tuple, expected))


def test_drawn_documents_are_whole_rows(spark, docs):
    target = spark.createDataFrame([("word1 word2",)], "text string")
    ranks = draw_ranks(docs, Resemblance.fit(docs, target), percent=50).where("rank is not null")
    drawn = draw_documents(docs, target, percent=50)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {r["doc_id"] for r in ranks.collect()}
    assert draw_documents(docs.limit(0), target).count() == 0
    assert draw_documents(docs, target.limit(0), percent=50).count() > 0


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_version(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    got = Counter(map(tuple, measured(docs).select("doc_id", *names).collect()))
    assert got == Counter((r["doc_id"], *_counts(r["text"])) for r in docs.collect())


def test_verdict_does_not_depend_on_the_order(docs):
    good = "The five boxing wizards jump quickly over lazy dogs, while seven quiet foxes watch. "
    rows = [(0, good), (1, good.replace(" ", "## ")), (2, good.upper()), (3, good.replace(" ", "!! ")), (4, good[:30])]
    made = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in judged(made).collect()} == {0: True, 1: False, 2: False, 3: False, 4: False}
    assert judged(docs).count() == docs.count() and judged(docs.limit(0)).count() == 0


def test_rules_that_reject_most_per_second_come_first(spark):
    rows = spark.range(1000)
    slow = F.size(F.filter(F.sequence(F.lit(0), F.lit(2000)), lambda x: x % 7 == F.col("id") % 7)) >= 0
    rules = {"never": slow, "slow": slow & (F.col("id") % 2 == 0), "quick": F.col("id") % 2 == 0, "null": F.lit(None).cast("boolean")}
    order = order_rules(rows, rules)
    assert [rule.name for rule in order][:1] == ["null"] and order[0].rejected == 1000
    del rules["null"]
    order = order_rules(rows, rules)
    assert order[0].name == "quick" and [rule.rejected for rule in order] == [500, 0, 0]
    fails = {"first": F.lit(False), "second": F.raise_error(F.lit("evaluated")).cast("boolean")}
    trial = rows.select(cascade(fails, [TimedRule("first", 1, 1), TimedRule("second", 1, 1)]).alias("ok"))
    assert trial.where("ok").count() == 0


@pytest.mark.parametrize("same_label", [True, False])
def test_many_queries_search_a_tree_at_once(same_label):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-300, 300, (1500, 4)), rng.integers(-3, 3, (1500, 4)) + 200,
                              np.full((700, 4), 150), np.zeros((3, 4))]).astype(float)  # a third near copies, 700 equal
    ids, labels = rng.permutation(len(vectors)), rng.integers(0, 3, len(vectors))
    asked = np.concatenate([np.arange(0, len(vectors), 9), [len(vectors) - 1]])
    own = (vectors[asked] ** 2).sum(axis=1)
    lows = np.column_stack([np.full(len(asked), -np.inf), own // 2, np.full(len(asked), np.inf)])
    highs = np.column_stack([np.full(len(asked), np.inf), own - 1000, np.full(len(asked), -np.inf)])
    expected = []
    for q, row in enumerate(asked):
        scores = vectors @ vectors[row]
        counts = ((labels == labels[row]) == same_label) & (ids != ids[row])
        for w in range(3):
            within = np.flatnonzero(counts & (scores >= lows[q, w]) & (scores <= highs[q, w]))
            best = within[np.lexsort((ids[within], -scores[within]))[:4]]
            expected += [(q, w, ids[i], scores[i]) for i in best]
    found = CoverTree(ids, labels, vectors).search(vectors[asked], ids[asked], labels[asked], same_label, lows, highs, 4)
    assert list(zip(*found)) == expected
    nothing = CoverTree(ids[:0], labels[:0], vectors[:0]).search(vectors[:2], ids[:2], labels[:2], same_label, lows[:2], highs[:2], 4)
    assert [len(part) for part in nothing] == [0] * 4


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=6)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(i, i % 2, [float(x) for x in near + 0.01 * (i % 5)]) for i in range(300, 900)]  # near copies and ties
    rows += [(900, 1, [0.0] * 6), (901, 1, [1.0, 2.0]), (902, 2, [1.0, 2.0]), (903, 1, [1.0, 1.9])]
    odd = [(904, None, [1.0] * 6), (905, 1, None), (906, 1, [1.0] * 5 + [None]), (907, 1, [float("nan")] * 6),
           (908, 1, []), (None, 1, [1.0] * 6), (300, 5, [9.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit(1))
    expected = []
    for anchor, label, query in rows:
        if anchor % 4:
            continue
        whole = lambda v: [math.floor(256 * float(np.float32(x))) for x in v]
        scored = sorted((-sum(a * b for a, b in zip(whole(v), whole(query))), i, own == label)
                        for i, own, v in rows if i != anchor and len(v) == len(query))
        for positive, i, _ in [x for x in scored if x[2]][:5]:
            within = [x for x in scored if not x[2] and -80 * positive <= -100 * x[0] <= -100 * positive][:5]
            expected += [(anchor, i, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(within, 1)]
    got = hard_negatives(df, F.col("vec_id") % 4 == 0, block_vectors=400)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_read_their_vectors_three_times(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(i, i % 2, [1.0, i / 50]) for i in range(50)] + [(50, 1, None), (51, 1, [None, 1.0]), (7, 1, [1.0, 0.0])]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "vec_id long, label int, embedding array<float>")
    found = hard_negatives(df, F.col("vec_id") < 10).collect()
    assert {r["anchor_id"] for r in found} == set(range(10))
    assert read.value <= 3 * len(rows)  # to count them, to build trees, and for the anchors
