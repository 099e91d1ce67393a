"""Near-duplicate documents: an exact similarity join over a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Similar sets are put into small groups, and each group's union of tokens is stored as rows
of a (token, group) matrix. A set can only be similar to a member of a group that holds
enough of its tokens, so only groups that meet in the matrix and whose token counts leave
room for enough common tokens are brought together. Of these, a group gets just the sets that hold
one of its tokens themselves, and a query opens only groups whose union overlaps it enough.

The matrix needs just each set's rarest tokens: a set of n tokens shares at least t * n of
them with any set of similarity t, so two similar sets have a token in common among the
first n - ceil(t * n) + 1 of both in any one order of all tokens. Putting tokens that many
documents share last keeps common passages out of the matrix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.operators.components import component_roots
from clusterkit.llm.storage import Scratch, checkpointed, free_name
from clusterkit.llm.words import mix, shingle_sets

SIMILAR_PERCENT = 80
GROUP_SETS = 64
COMMON_TOKENS = 1 << 17
COMMON_IN_BATCH = 2
# So many rows of a list of keys are sent to every executor, some 100 MB; longer lists are joined
# by a shuffle.
MOST_SENT = 2_000_000
# A profile counts a set's tokens by their first 7 bits; a count of 255 stands for any number.
PROFILE_BYTES = 128
# The sets of a group differ by less than this factor in size.
SIZE_STEP = 1.25


def common_tokens(texts: DataFrame, most: int = COMMON_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Ascending hashes of the shingles in most documents, and their ranks by frequency.

    Every batch of documents reports the shingles that several of its documents share. The
    result only decides in which order tokens are looked at, so the limit of ``most`` tokens
    bounds memory without touching results.
    """
    column = texts.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, docs = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch[column])]),
                                     return_counts=True)
            shared = docs >= COMMON_IN_BATCH
            yield pa.record_batch({"token": tokens[shared].view(np.int64), "docs": docs[shared]})

    counts = (texts.mapInArrow(count, "token long, docs long")
              .groupBy("token").agg(F.sum("docs").alias("docs"))
              .orderBy(F.desc("docs"), "token").limit(most).toPandas())
    tokens = counts["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.argsort(np.argsort(-counts["docs"].to_numpy(), kind="stable"))[order]


def set_number(own: np.ndarray) -> int:
    """A number that equal shingle sets have in common."""
    with np.errstate(over="ignore"):
        return int((mix(own).sum() + np.uint64(len(own))).view(np.int64))


def rare_first(common: tuple[np.ndarray, np.ndarray], percent: int) -> Column:
    """A function of a text column: ``size`` of its shingle set, ``set_id``, equal for equal
    sets and null for empty ones, the set's ``profile``, its rarest tokens as ``tokens``, and ``anchor``, a
    token that similar sets likely share: the one with the smallest hash, of the common
    tokens where these make up most of the set, as in a text with very many near copies."""
    hashes, ranks = common
    kind = T.StructType([T.StructField("size", T.LongType()), T.StructField("set_id", T.LongType()),
                         T.StructField("anchor", T.LongType()),
                         T.StructField("profile", T.BinaryType()),
                         T.StructField("tokens", T.ArrayType(T.LongType()))])

    @F.arrow_udf(kind)
    def describe(texts: pa.Array) -> pa.Array:
        sizes, ids, anchors, profiles = [], [], [], []
        held, counts = [np.zeros(0, np.uint64)], [0]
        for own in shingle_sets(texts):
            n = len(own)
            take = n - -(-n * percent // 100) + 1 if n else 0
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            common = hashes[at] == own if len(hashes) else np.zeros(n, bool)
            rare = own[~common][:take]
            if len(rare) < take:
                rest = own[common][np.argsort(-ranks[at[common]], kind="stable")]
                rare = np.concatenate([rare, rest[:take - len(rare)]])
            sizes.append(n)
            ids.append(set_number(own) if n else None)
            likely = own[common] if 2 * np.count_nonzero(common) >= n else own
            counted = np.bincount((own >> np.uint64(57)).astype(np.int64), minlength=PROFILE_BYTES)
            profiles.append(np.minimum(counted, 255).astype(np.uint8).tobytes())
            anchors.append(int(likely[0].view(np.int64)) if n else None)
            held.append(rare)
            counts.append(len(rare))
        tokens = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                          pa.array(np.concatenate(held).view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(anchors, pa.int64()), pa.array(profiles, pa.binary()), tokens],
            names=["size", "set_id", "anchor", "profile", "tokens"])
    return describe


@F.arrow_udf(T.BinaryType())
def joint_profile(members: pa.Array) -> pa.Array:
    """The largest count of any member, for lists of profiles."""
    return pa.array([np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, PROFILE_BYTES)
                     .max(axis=0).tobytes() for profiles in members.to_pylist()], pa.binary())


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("token", T.LongType()), T.StructField("holders", T.LongType())])))
def token_holders(members: pa.Array) -> pa.Array:
    """The distinct tokens of each group, from its members' lists, and which members hold each:
    the bit of member i, modulo 64, is set in ``holders``."""
    held = members.flatten()
    first = np.cumsum(np.concatenate([[0], members.value_lengths().to_numpy()]))
    group = np.repeat(np.arange(len(members)), np.diff(first))
    bits = np.left_shift(np.int64(1), (np.arange(len(held)) - first[group]) % 64)
    counts = held.value_lengths().to_numpy()
    tokens, group, bits = held.flatten().to_numpy(), np.repeat(group, counts), np.repeat(bits, counts)
    order = np.lexsort((tokens, group))
    tokens, group, bits = tokens[order], group[order], bits[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (group[1:] != group[:-1])
    at = np.flatnonzero(new)
    holders = np.bitwise_or.reduceat(bits, at) if len(at) else bits
    offsets = np.searchsorted(group[at], np.arange(len(members) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(tokens[at]), pa.array(holders)], names=["token", "holders"]))


@F.arrow_udf(T.LongType())
def shared_at_most(a: pa.Array, b: pa.Array) -> pa.Array:
    """The most tokens that sets with these profiles can have in common."""
    counts = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, PROFILE_BYTES)
              for side in (a, b)]
    least = np.minimum(*counts).astype(np.int64)
    least[least == 255] = 1 << 40
    return pa.array(least.sum(axis=1), pa.int64())


@F.arrow_udf(T.BinaryType())
def deflated(texts: pa.Array) -> pa.Array:
    """Texts at less than half their size, for the shuffles on the way to their groups."""
    return pa.array([zlib.compress(text.as_py() or b"", 1) for text in texts.cast(pa.large_binary())],
                    pa.binary())


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that share a doc_id or have none."""
    return F.xxhash64(doc_id, text)


class OpenGroup:
    """The sets of a group that queries are compared with."""

    def __init__(self, percent: int):
        self.percent = percent
        self.ids: list[int] = []
        self.parent: list[int] = []
        self.sizes = self.owners = np.zeros(0, np.int64)
        self.pool = self.union = np.zeros(0, np.uint64)

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def links(self, set_id: int, own: np.ndarray) -> list[tuple[int, int]]:
        """Links from a query to the group's similar sets, one for each part of the group
        that earlier links have not connected yet."""
        if not len(self.pool):
            return []
        if len(self.union):
            at = np.minimum(np.searchsorted(self.union, own), len(self.union) - 1)
            if 100 * np.count_nonzero(self.union[at] == own) < self.percent * len(own):
                return []
        at = np.minimum(np.searchsorted(own, self.pool), len(own) - 1)
        shared = np.bincount(self.owners[own[at] == self.pool], minlength=len(self.ids))
        similar = np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(own) - shared))
        parts = sorted({self._root(int(i)) for i in similar})
        for part in parts[1:]:
            self.parent[part] = parts[0]
        return [(set_id, self.ids[part]) for part in parts]

    def admit(self, set_id: int, own: np.ndarray) -> list[tuple[int, int]]:
        """Add a member, and return its links to the members so far."""
        found = self.links(set_id, own)
        self.parent.append(self._root(self.ids.index(found[0][1])) if found else len(self.ids))
        self.owners = np.append(self.owners, np.full(len(own), len(self.ids)))
        self.ids.append(set_id)
        self.sizes = np.append(self.sizes, len(own))
        self.pool = np.concatenate([self.pool, own])
        return found

    def close(self) -> None:
        """All members are in: note their union of tokens."""
        if not len(self.union):
            self.union = np.unique(self.pool)


def linker(percent: int):
    """A function over Arrow batches of ``opened``, ``side``, ``set_id`` and deflated ``text``,
    sorted by the first two: a group's members (side 0) come before the queries to it (side 1)."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, group = None, OpenGroup(percent)
        for batch in batches:
            found = []
            texts = pa.array(map(zlib.decompress, batch["text"].to_pylist()), pa.large_binary())
            rows = zip(batch["opened"].to_pylist(), batch["side"].to_pylist(),
                       batch["set_id"].to_pylist(), shingle_sets(texts))
            for number, side, set_id, own in rows:
                if number != opened:
                    opened, group = number, OpenGroup(percent)
                # Another text under the same key is not the one that the group holds.
                if not len(own) or set_number(own) != set_id:
                    continue
                if side == 0:
                    found += group.admit(set_id, own) if set_id not in group.ids else []
                else:
                    group.close()
                    found += group.links(set_id, own)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch({"set_a": pairs[:, 0], "set_b": pairs[:, 1]})
    return link


def is_short(keys: DataFrame) -> bool:
    """Whether a stored list of keys may be broadcast."""
    return keys.count() <= MOST_SENT


def set_groups(sets: DataFrame, group_sets: int = GROUP_SETS) -> DataFrame:
    """Groups of sets with the same anchor and about the same size, at most ``group_sets`` in each, with
    their union of tokens.

    ``sets`` describes each document as ``rare_first`` does and has its ``row``, the ``row_key``.
    Texts that have just one common line in common share an anchor too; their sizes keep most of them apart.
    """
    within = Window.partitionBy("anchor", "step").orderBy("size", "set_id")
    # Equal sets have the same anchor, so one shuffle by anchor serves all steps.
    distinct = (sets.where("set_id is not null").repartition("anchor").dropDuplicates(["anchor", "set_id"])
                .select("row", "set_id", "size", "tokens", "anchor", "profile",
                        F.floor(F.log(SIZE_STEP, "size")).alias("step"))
                .withColumn("block", F.floor((F.row_number().over(within) - 1) / group_sets)))
    return (distinct.groupBy("anchor", "step", "block").agg(
        F.collect_list(F.struct("row", "set_id", "tokens", "profile")).alias("held"),
        F.min("size").alias("least"), F.max("size").alias("most"))
        .select(F.xxhash64("anchor", "step", "block").alias("group"), "least", "most",
                F.transform("held", lambda m: F.struct(m["row"], m["set_id"])).alias("members"),
                joint_profile("held.profile").alias("profile"), token_holders("held.tokens").alias("tokens")))


def visits(groups: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Which sets a task must see together: ``row``, ``opened``, ``side`` and ``set_id``. A group is opened
    with its own sets (side 0), and those sets of other groups that hold one of its tokens come as
    queries (side 1)."""
    matrix = groups.select("group", F.inline("tokens"))
    meets = (matrix.withColumnsRenamed({"group": "a", "holders": "of_a"})
             .join(matrix.withColumnsRenamed({"group": "b", "holders": "of_b"}), "token").where("a < b")
             .groupBy("a", "b").agg(F.bit_or("of_a").alias("of_a"), F.bit_or("of_b").alias("of_b")))
    # Similar sets have similar sizes, and their groups' profiles leave room for enough
    # common tokens.
    described = lambda of: groups.select(
        F.col("group").alias(of), F.struct("least", "most", "profile", F.size("members").alias("held"))
        .alias(f"about_{of}"))
    room = shared_at_most("about_a.profile", "about_b.profile")
    # The group with fewer sets to send sends them to the other; of equals, the smaller group does.
    sends = lambda of: F.struct(F.bit_count(f"of_{of}"), f"about_{of}.held")
    visit = lambda opened, group: F.struct(F.col(opened).alias("opened"), F.lit(1).alias("side"),
                                           F.col(group).alias("group"), F.col(f"of_{group}").alias("sent"))
    meets = (meets.join(described("a"), "a").join(described("b"), "b")
             .where((percent * F.col("about_a.least") <= 100 * F.col("about_b.most"))
                    & (percent * F.col("about_b.least") <= 100 * F.col("about_a.most")))
             .where((100 + percent) * room
                    >= percent * (F.col("about_a.least") + F.col("about_b.least")))
             .select(F.when(sends("a") > sends("b"), visit("a", "b")).otherwise(visit("b", "a")).alias("v"))
             .select("v.*"))
    meets = checkpointed(meets)
    opened = (meets.select("opened")
              .unionAll(groups.where(F.size("members") > 1).select("group")).distinct()
              .select("opened", F.lit(0).alias("side"), F.col("opened").alias("group"), F.lit(-1).alias("sent")))

    return (groups.select("group", F.posexplode("members").alias("place", "m")).select("group", "place", "m.*")
            .join(meets.unionAll(opened), "group").where("shiftright(sent, place) & 1 = 1")
            .select("row", "opened", "side", "set_id"))


def similar_sets(docs: DataFrame, members: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links (``set_a``, ``set_b``) that connect all sets connected by similarity, from the texts of
    ``docs`` (``doc_id``, ``text``) that ``members``, a stored table, brings together as ``visits`` says."""
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), "text")
    if is_short(members):  # only texts that a group needs are deflated and shuffled
        wanted = texts.join(F.broadcast(members), "row").withColumn("text", deflated("text"))
    else:
        wanted = texts.withColumn("text", deflated("text")).join(members, "row")
    together = (wanted.select("opened", "side", "set_id", "text")
                .repartition("opened").sortWithinPartitions("opened", "side"))
    return together.mapInArrow(linker(percent), "set_a long, set_b long")


def _labelled(docs: DataFrame, percent: int) -> DataFrame:
    """``row``, ``doc_id``, ``size`` and ``root``, equal within a group and null without words, of each
    row of ``docs`` (``doc_id``, ``text``)."""
    describe = rare_first(common_tokens(docs.select("text")), percent)
    described = Scratch(docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row"),
                                    describe("text").alias("s")).select("doc_id", "row", "s.*"), "shingle-sets")
    sets = checkpointed(described.table.select("row", "doc_id", "size", "set_id"))
    groups = Scratch(set_groups(described.table), "set-groups")
    described.delete()
    members = checkpointed(visits(groups.table, percent))
    groups.delete()
    roots = component_roots(similar_sets(docs, members, percent))
    return (sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every document with its group of near copies: ``doc_id``, ``n_shingles`` (distinct
    five-word shingles) and ``component_id``, the smallest doc_id reachable over links.

    A text of fewer words counts as one shingle; documents without words, null texts too,
    link with nothing and keep their own id. Rows that repeat a doc_id or have none are
    compared each by its own text.
    """
    labelled = _labelled(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), percent)
    first = labelled.groupBy("root").agg(F.min("doc_id").alias("first"))
    return labelled.join(first, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id, rows
    without an id last.

    Documents without words stay. Rows with equal id and text stay or go together.
    """
    labelled = checkpointed(_labelled(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), percent)
                            .where("root is not null")
                            .select("root", "row", F.struct(F.isnull("doc_id"), "doc_id", "row").alias("place")))
    first = labelled.groupBy("root").agg(F.min("place").alias("first")).select("root", "first.row")
    key = free_name(docs, "row")
    gone = checkpointed(labelled.select("row").join(first.select("row"), "row", "left_anti").distinct()
                        .withColumnRenamed("row", key))
    return (docs.withColumn(key, row_key(F.col(doc_id), F.col(text)))
            .join(F.broadcast(gone) if is_short(gone) else gone, key, "left_anti")
            .select(*docs.columns))
