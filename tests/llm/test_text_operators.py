"""Text operators against plain Python versions on small rows. All texts are made up."""

import hashlib
import itertools
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterkit.llm.chat import format_conversations, parse_chat, unescaped
from clusterkit.llm.exact_dedup import copy_groups, drop_copies
from clusterkit.llm import near_dedup, page_text
from clusterkit.llm.licences import KNOWN_TEXTS, scan_licences
from clusterkit.llm.mixing import mix_documents, mix_shares
from clusterkit.llm.near_dedup import drop_near_copies, near_copies
from clusterkit.llm.neighbours import nearest
from clusterkit.llm.packing import bucket_limits, pack
from clusterkit.llm.page_text import extract_main_text
from clusterkit.llm.toxicity import marginals

WORDS = r"[^\x20\x09-\x0D]+"


def _texts():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdé"), rng.integers(2, 7)))
    base = [[word() for _ in range(n)] for n in (3, 40, 60, 90, 400)]
    texts = [None, "", " \n", "One two", "one TWO", "É x y z w", "é x y z w"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for i in rng.integers(0, len(words), rng.integers(0, 4)):
                copy[i] = word()
            texts.append(" ".join(copy))
    return texts + texts[8:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 17 else None, text, f"s{i % 3}" if i % 5 else None, i)
            for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digest long").cache()


def _components(rows):
    sets = []
    for _, text in rows:
        words = [w.encode().lower() for w in re.findall(WORDS, text or "")]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = root[i], root[j]
            root = [new if r == old else r for r in root]
    first = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            first[r] = min(first.get(r, doc_id), doc_id)
    return Counter((doc_id, len(s), first.get(r, doc_id) if s else doc_id)
                   for (doc_id, _), s, r in zip(rows, sets, root))


def test_near_copies_equal_all_pairs(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, near_copies(docs).collect())) == _components(rows)


def test_near_copies_with_lists_too_long_to_send(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "MOST_SENT", 0)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, near_copies(docs).collect())) == _components(rows)
    assert drop_near_copies(docs).count() < len(rows)


def test_near_copies_of_a_cluster_with_many_groups(spark, monkeypatch):
    """Made-up chains of edits: neighbours are similar, ends are not, and groups hold few sets."""
    monkeypatch.setattr(near_dedup.set_groups, "__defaults__", (3,))
    rng, rows = np.random.default_rng(8), []
    for chain in range(3):
        words = [f"c{chain}w{i}" for i in range(70)]
        for step in range(60):
            words[int(rng.integers(0, 70))] = f"c{chain}new{step}"
            rows.append((len(rows), " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies(df).collect()
    assert Counter(map(tuple, got)) == _components(rows) and len({r["component_id"] for r in got}) < 100


def test_texts_with_one_common_line_are_not_brought_together(spark):
    """Made-up texts of all lengths that share their first line and nothing else."""
    line = " ".join(f"line{i}" for i in range(12))
    rows = [(i, f"{line} " + " ".join(f"d{i}w{j}" for j in range(4 + i % 300))) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    describe = near_dedup.rare_first(near_dedup.common_tokens(df.select("text")), 80)
    sets = df.select(F.col("doc_id").alias("row"), describe("text").alias("s")).select("row", "s.*")
    sent = near_dedup.visits(near_dedup.set_groups(sets)).where("side = 1").count()
    assert sent < len(rows) / 4


def test_near_copies_keep_one_document_each(docs):
    groups = {r["component_id"] for r in near_copies(docs).where("doc_id is not null").collect()}
    kept = [r["doc_id"] for r in drop_near_copies(docs).where("doc_id is not null").collect()]
    assert sorted(kept) == sorted(groups)


def test_exact_copies_with_full_buckets(docs):
    lower = lambda t: (t or "").encode().lower()
    rows = docs.collect()
    largest = {}
    for r in rows:
        key = lower(r["text"])
        largest[key] = max(largest.get(key, -1), -1 if r["doc_id"] is None else r["doc_id"])
    got = drop_copies(docs, bucket_bytes=300)
    assert got.columns == docs.columns
    assert {lower(r["text"]): -1 if r["doc_id"] is None else r["doc_id"] for r in got.collect()} == largest
    groups = copy_groups(docs).collect()
    assert len(groups) == len(rows) and sum(r["kept"] for r in groups) == len(largest)
    sizes = Counter(hashlib.sha256(lower(r["text"])).hexdigest() for r in rows)
    assert all(sizes[r["text_sha256"]] == r["group_size"] for r in groups)


def test_mix_meets_every_target(docs):
    shares = mix_shares(docs, (5, 2, 1)).toPandas()
    by_source = shares.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 2
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert by_source["target"].sum() == pytest.approx(shares["size"].sum())
    mixed = mix_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    words = sum(len(re.findall(WORDS, r["text"] or "")) for r in mixed.collect())
    assert words == shares["taken"].sum()


def test_mix_cuts_one_document_of_a_source_without_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(10)) for i in range(40)]
    df = spark.createDataFrame([(None, text, "ab"[i % 2]) for i, text in enumerate(texts)],
                               "doc_id long, text string, source string")
    cut = [row for row in mix_documents(df, (5, 2)).collect() if row["text"] not in texts]
    assert len(cut) <= 2 and len({row["source"] for row in cut}) == len(cut)


def test_bucket_limits_are_optimal():
    rng = np.random.default_rng(0)
    for _ in range(40):
        lengths = np.sort(rng.choice(50, rng.integers(1, 8), replace=False))
        counts, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))
        cost = lambda limits: (np.array(limits)[np.searchsorted(limits, lengths)] * counts).sum()
        best = min(cost(sorted({*chosen, lengths[-1]})) for n in range(buckets)
                   for chosen in itertools.combinations(lengths[:-1], min(n, len(lengths) - 1)))
        assert cost(bucket_limits(lengths, counts, buckets)) == best


def test_batches_stay_within_budget(docs):
    packed = pack(docs, batch_tokens=500).toPandas()
    assert len(packed) == docs.count() and not packed.duplicated(["batch", "place"]).any()
    assert (packed["length"] <= packed["padded_length"]).all()
    sizes = packed.groupby("batch")["padded_length"].agg(["sum", "count"])
    assert ((sizes["sum"] <= 500) | (sizes["count"] == 1)).all()


def test_chat_reads_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<", None, "é<s>"]
    turns = [(c, t, role, text) for c, pair in enumerate(itertools.permutations(texts, 2))
             for t, (role, text) in enumerate(zip(("user", "assistant"), pair))]
    turns += [(99, 0, "odd\nrole\\", "x"), (99, 1, None, "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for row in format_conversations(df).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == row["conv_id"]]
        assert parse_chat(row["formatted"]) == own
        learnt = [unescaped(row["formatted"][a:b]) for a, b in row["loss_spans"]]
        assert learnt == [text for role, text in own if role == "assistant"]


def test_neighbours_are_nearly_all_found(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                               "vec_id long, embedding array<float>")
    got = nearest(df, F.col("vec_id") % 50 == 0, block_vectors=200).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        own = {r["vec_id"]: r["score"] for r in got if r["query_id"] == q}
        assert len(own) == 5 and all(abs(cosines[i] - s) < 1e-12 for i, s in own.items())
        hits += len(own.keys() & set(np.argsort(-cosines)[:5].tolist()))
    assert hits >= 0.9 * 60


def test_neighbours_with_repeated_ids_and_ties_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8))
    near = [(1, (vectors[0] + rng.normal(size=8) / 1000).tolist()) for _ in range(7)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + near + [(400 + i, (vectors[50] * 2).tolist()) for i in range(7)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert all(len(ids) == len(set(ids)) == 5 for ids in found.values())
    assert found[0][0] == 1 and found[50] == [400, 401, 402, 403, 404]


def test_main_text_leaves_page_furniture_out(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav>"
            "<div class='cookie notice'>Accept</div><article><h1>Head &amp; line</h1><p>First <b>bold"
            "<br>part<p>Second\n part</p><form><input></form></article><section id=comments><p>Nice!</p>"
            "</section><script>var a='</p>'</script><footer>&copy; x</footer></body></html>")
    df = spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None), (3, "", "plain")],
                               "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(df).collect()}
    assert got == {1: ("Head & line\nFirst bold part\nSecond part", 39), 2: ("", 0), 3: ("plain", 5)}


def _main_texts(pages):
    read = [page_text.page_tokens(page) for page in pages]
    template = page_text.template_texts(read)
    return [page_text.main_text(tokens, template) for tokens in read]


def test_template_decides_inside_and_outside_articles():
    teasers = "<article><a>Read this too</a></article><article><a>And that</a></article>"
    outside = [f"<div><p>Body {i} in a plain element, {i * i} words long</p></div>{teasers}" for i in range(9)]
    assert _main_texts(outside) == [f"Body {i} in a plain element, {i * i} words long" for i in range(9)]
    entries = lambda i: "".join(f"<li>Entry {i}.{k}<br>Reply</li>" for k in range(i % 3 + 1))
    inside = [f"<article><p>Share this page</p><p>Story {i}</p><ul>{entries(i)}</ul></article>" for i in range(9)]
    assert _main_texts(inside) == ["\n".join([f"Story {i}", *(f"Entry {i}.{k}" for k in range(i % 3 + 1))])
                                   for i in range(9)]


def test_template_of_small_hosts_and_beside_other_layouts():
    page = lambda i: f"<div>Site notice</div><p>Page {i} has a text of its own</p>"
    text = lambda i: f"Page {i} has a text of its own"
    for n in (2, 3, 20):
        assert _main_texts([*map(page, range(n)), "", ""]) == [*map(text, range(n)), "", ""]
    assert _main_texts([*map(page, range(5)), "<h1>Not found</h1>"]) == [*map(text, range(5)), "Not found"]
    shop = [f"<section><p>Add to cart</p><p>Thing {i}</p></section>" for i in range(9)]
    assert _main_texts([*map(page, range(12)), *shop]) == [*map(text, range(12)), *(f"Thing {i}" for i in range(9))]


@pytest.mark.parametrize("start", [
    "<body class='has-sidebar'><div>", "<body class='sidebar'><div>", "<div id=content class='with-sidebar'>",
    "<article class='post comments-open'>", "<main id='menu'>"])
def test_names_that_only_mention_furniture_keep_the_text(start):
    page = f"{start}<p>Main text</p><div class='site-footer'>Imprint</div><div id='comments'>Nice!</div>"
    assert _main_texts([page]) == ["Main text"]


def test_articles_of_small_hosts_keep_the_lines_they_share():
    """Made-up articles that have a heading, an ingredient and a closing line in common."""
    intro = [f"<article><h2>Introduction</h2><p>Text {i} is its own</p></article>" for i in range(2)]
    assert _main_texts(intro) == [f"Introduction\nText {i} is its own" for i in range(2)]
    recipes = [f"<div>Home</div><main><h1>Dish {i}</h1><ul><li>Salt</li><li>{i} eggs, beaten</li></ul>"
               "<p>Serve warm.</p></main>" for i in range(4)]
    assert _main_texts(recipes) == [f"Dish {i}\nSalt\n{i} eggs, beaten\nServe warm." for i in range(4)]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>t</title><body><p>Body text</p></body></html>", "Body text"),
    ("<head><meta charset=utf-8><p>No body tag</p>", "No body tag"),
    ("<title>Not a block</title><p title=it's>One</p><p>it's two</p>", "One\nit's two"),
    ("<h2 class='section-header'>Heading</h2><p data-id='comments'>Text", "Heading\nText"),
    ("<p title='a > b'>Quoted</p><a href=/x/>link</a><br/>", "Quoted\nlink"),
])
def test_unusual_markup_keeps_the_text(page, text):
    assert _main_texts([page]) == [text]


def test_versions_of_a_page_are_no_template():
    versions = [f"<p>A long paragraph that both versions share</p><p>Seen {i} times</p>" for i in range(2)]
    assert _main_texts(versions) == [f"A long paragraph that both versions share\nSeen {i} times" for i in range(2)]


def test_licence_lines_match_in_any_spelling(spark):
    df = spark.createDataFrame([(1, "Text\nreleased under  the MIT licence"), (2, None),
                                (3, "(c) 2020 A. Person\nReleased under the MIT License."), (4, "MIT")],
                               "doc_id long, text string")
    got = {tuple(r) for r in scan_licences(df).collect()}
    assert got == {(1, 2, "MIT"), (3, None, "MIT"), (3, 2, "MIT")}


def test_whole_licence_matches_however_its_lines_break(spark):
    licence = next(text for name, text in KNOWN_TEXTS if name == "MIT" and len(text) > 500)
    broken = "Copyright 2021 A. Person\r\n" + "\n".join(licence.replace("sublicense", "sub-licence").split())
    df = spark.createDataFrame([(1, broken), (2, broken + " more")], "doc_id long, text string")
    assert [tuple(r) for r in scan_licences(df).collect()] == [(1, None, "MIT")]


def test_whole_licences_match_with_title_and_owner(spark):
    """The owners are made up; the long texts are those that Debian systems hold."""
    texts = {name: text for name, text in KNOWN_TEXTS if len(text) > 500}
    owner = "\n\nCopyright (c) 2021 A. Person\n\n"
    rows = [("MIT", "MIT License" + owner + texts["MIT"]),
            ("MIT", "The MIT License (MIT)" + owner + texts["MIT"]),
            ("ISC", "ISC License" + owner + texts["ISC"].replace("THE\nAUTHOR", "A. PERSON")),
            ("BSD-2-Clause", "BSD 2-Clause License" + owner + texts["BSD-2-Clause"]),
            ("BSD-3-Clause", "BSD 3-Clause License" + owner + texts["BSD-3-Clause"]
             .replace("the copyright holder nor", "Person Ltd. nor").replace("3. ", "* "))]
    folder = Path("/usr/share/common-licenses")
    rows += [(name, (folder / file).read_text()) for name, file in (
        ("Apache-2.0", "Apache-2.0"), ("GPL-2.0", "GPL-2"), ("GPL-3.0", "GPL-3"), ("LGPL-3.0", "LGPL-3"),
        ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0")) if (folder / file).exists()]
    df = spark.createDataFrame([*rows, ("none", "MIT License\n" + texts["MIT"] + " more")], "doc_id string, text string")
    whole = scan_licences(df).where("line is null").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in whole) == sorted((name, name) for name, _ in rows)


def test_pages_of_large_hosts_read_alike_on_both_joins(spark, monkeypatch):
    rows = [(i, f"http://h{i % 2}.example/{i}", f"<p>Menu</p><p>Page {i} says {i * i}</p>") for i in range(80)]
    df = spark.createDataFrame([*rows, (None, None, None)], "page_id long, url string, html string")
    few = sorted(map(str, extract_main_text(df, group_pages=20).collect()))
    monkeypatch.setattr(page_text, "MOST_BROADCAST_HOSTS", 0)
    assert sorted(map(str, extract_main_text(df, group_pages=20).collect())) == few
    assert len(few) == 81


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    toxic, follow, first = rng.normal(size=11), rng.normal(size=(2, 2)), np.zeros(11, bool)
    first[[0, 4, 5]] = True
    total, hot = 0.0, np.zeros(11)
    for states in itertools.product((0, 1), repeat=11):
        steps = sum(follow[states[i - 1], states[i]] for i in range(1, 11) if not first[i])
        weight = np.exp(np.dot(toxic, states) + steps)
        total, hot = total + weight, hot + weight * np.array(states)
    assert np.allclose(marginals(toxic, first, follow)[0], hot / total)


@pytest.mark.parametrize("operator", [near_copies, copy_groups, pack, drop_copies, drop_near_copies,
                                      lambda d: mix_shares(d, (1,)), lambda d: mix_documents(d, (1,))])
def test_empty_tables_stay_empty(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_near_copies_without_ids(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(1500)]  # made up: all near copies of one text
    df = spark.createDataFrame([(None, text) for text in texts] + [(None, None), (7, "alone " * 9)], "doc_id long, text string")
    kept = drop_near_copies(df).collect()
    assert len(kept) == 3 and {r["text"] for r in kept} - set(texts) == {None, "alone " * 9}
