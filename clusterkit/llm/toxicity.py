"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry the only labels, so token labels are derived from them: a token counts as
toxic if it is, or starts with, a piece of text that occurs in toxic documents and almost
nowhere else. A two-state chain learns from these tokens which pieces speak for a toxic
token and how toxic tokens follow each other. Forward-backward gives every token's
probability of being toxic; their sum over the document decides its score, and runs of
likely tokens are the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.samples import labelled_sample
from clusterkit.llm.storage import checkpointed
from clusterkit.llm.words import PUNCTUATION, hash_sums, pieces, span_hashes, utf8, word_spans

SAMPLE_ROWS = 12_000
CHAIN_ROWS = 600
MOST_PIECES = 20_000
PREFIX_BYTES = (4, 5, 6, 8)
LEAST_TOXIC_DOCS = 3
# The weight of a telling piece before and without any chain that holds it.
PIECE_WEIGHT = 4.0
# How much likelier a piece must be in a toxic document than in another one.
TELLING_RATIO = 50


def token_pieces(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each token and of its first bytes."""
    sums = hash_sums(raw)
    yield span_hashes(sums, starts, stops)
    for size in PREFIX_BYTES:
        yield span_hashes(sums, starts, np.minimum(starts + size, stops))


@dataclass
class ToxicityModel:
    """``pieces`` are ascending hashes with one weight each. ``lift`` is the toxic state's
    log-potential for a token without known pieces, ``follow`` those of the steps between
    states, from a row's state to a column's. ``calibration`` turns the expected number of
    toxic tokens and the number of tokens into a document's score."""

    pieces: np.ndarray
    weights: np.ndarray
    lift: float
    follow: np.ndarray
    calibration: np.ndarray

    def known(self, raw: np.ndarray, starts: np.ndarray,
              stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers and piece numbers of all known pieces in the tokens."""
        maybe = np.zeros(1 << 16, bool)
        maybe[self.pieces & np.uint64(0xFFFF)] = True
        tokens, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        last = None
        for hashes in token_pieces(raw, starts, stops):
            rows = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
            if last is not None:  # a short token's prefix is the whole token again
                rows = rows[hashes[rows] != last[rows]]
            last = hashes if last is None else last
            at = np.minimum(np.searchsorted(self.pieces, hashes[rows]), len(self.pieces) - 1)
            hit = self.pieces[at] == hashes[rows] if len(self.pieces) else np.zeros(0, bool)
            tokens.append(rows[hit])
            found.append(at[hit])
        return np.concatenate(tokens), np.concatenate(found)

    def document_scores(self, expected: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_document_features(expected, tokens) @ self.calibration))


def _document_features(expected: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(expected)), np.log(expected + 0.01), np.log1p(tokens)])


def marginals(toxic: np.ndarray, first: np.ndarray,
              follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of the toxic state, and the four expected numbers of steps
    between states, for a batch of documents.

    ``toxic`` holds the tokens' log-potentials of the toxic state, ``first`` marks the first
    token of each document. Documents form one long chain, broken at these tokens, which is
    cut into equal stretches: the matrix product of each stretch gives the states at its ends,
    and all stretches then advance together.
    """
    n = len(toxic)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    width = int(np.sqrt(n)) + 1
    height = -(-n // width)
    lift = np.ones(height * width)
    lift[:n] = np.exp(toxic)

    def laid_out(values: np.ndarray, rest: float = 1.0) -> np.ndarray:
        full = np.full(height * width, rest)
        full[:n] = values
        return np.ascontiguousarray(full.reshape(width, height).T)

    # Potentials of each step from state 0 or 1 to state 0 or 1.
    stay = np.exp(follow)
    p00, p10 = (laid_out(np.where(first, 1.0, stay[s, 0])) for s in (0, 1))
    p01, p11 = (laid_out(lift[:n] * np.where(first, 1.0, stay[s, 1])) for s in (0, 1))

    def sweep(rows: range, columns: range, p00, p01, p10, p11) -> np.ndarray:
        """The toxic state's share before each row's step, going through ``rows``."""
        a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
        for i in rows:
            a, b, c, d = (a * p00[i] + b * p10[i], a * p01[i] + b * p11[i],
                          c * p00[i] + d * p10[i], c * p01[i] + d * p11[i])
            scale = 1 / (a + b + c + d)
            a, b, c, d = a * scale, b * scale, c * scale, d * scale
        share, enters = 0.5, np.empty(width)
        for j, (a, b, c, d) in zip(columns, np.column_stack([a, b, c, d])[columns].tolist()):
            enters[j] = share
            clean, hot = (1 - share) * a + share * c, (1 - share) * b + share * d
            share = hot / (clean + hot)
        held = np.empty((height, width))
        for i in rows:
            held[i] = enters
            clean = 1 - enters
            hot = clean * p01[i] + enters * p11[i]
            enters = hot / (clean * p00[i] + enters * p10[i] + hot)
        return held

    before = sweep(range(height), range(width), p00, p01, p10, p11)
    after = sweep(range(height - 1, -1, -1), range(width - 1, -1, -1), p00, p10, p01, p11)
    p00, p01 = (1 - before) * p00 * (1 - after), (1 - before) * p01 * after
    p10, p11 = before * p10 * (1 - after), before * p11 * after
    total = p00 + p01 + p10 + p11
    chance = ((p01 + p11) / total).T.ravel()[:n]
    inner = laid_out(~first, 0.0) / total
    return chance, np.array([[(p * inner).sum() for p in row] for row in ((p00, p01), (p10, p11))])


def telling_pieces(sample: DataFrame, sizes: dict[int, int],
                   most_pieces: int = MOST_PIECES) -> np.ndarray:
    """Ascending hashes of the pieces that occur almost only in toxic documents.

    ``sizes`` counts the sample's documents by label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                own = batch.filter(pa.array(batch["label"].to_numpy() == label))
                seen = []
                for text in own["text"]:
                    raw, offsets = utf8(pa.array([text.as_py()], pa.string()))
                    starts, stops, _ = word_spans(raw, offsets, PUNCTUATION)
                    seen.append(np.unique(np.concatenate([*token_pieces(raw, starts, stops)])))
                held, docs = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]),
                                       return_counts=True)
                yield pa.record_batch({"piece": held.view(np.int64), "label": np.full(len(held), label),
                                       "docs": docs.astype(np.int64)})

    ratio = TELLING_RATIO * (sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)
    docs = lambda label: F.sum(F.when(F.col("label") == label, F.col("docs")).otherwise(0))
    counts = (sample.mapInArrow(count, "piece long, label long, docs long")
              .groupBy("piece").agg(docs(1).alias("toxic"), docs(0).alias("clean"))
              .where((F.col("toxic") >= LEAST_TOXIC_DOCS)
                     & (F.col("toxic") >= ratio * (F.col("clean") + 0.02 * F.col("toxic")))))
    best = counts.orderBy(F.desc("toxic"), "piece").limit(most_pieces).toPandas()
    return np.sort(best["piece"].to_numpy(np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS, chain_rows: int = CHAIN_ROWS,
                 steps: int = 60) -> ToxicityModel:
    """Learn from labelled documents that are not held out.

    At most ``sample_rows`` of them are searched for telling pieces, and the token chains of
    at most ``chain_rows`` toxic and as many other ones train the random field; only the places of telling pieces
    in those chains reach the driver. Without toxic documents to learn from, all scores are 0.
    """
    sample = checkpointed(labelled_sample(docs, labels, label, sample_rows))
    sizes = dict(sample.groupBy("label").count().collect())
    known = telling_pieces(sample, sizes)
    model = ToxicityModel(known, np.full(len(known), PIECE_WEIGHT), -4.0, np.zeros((2, 2)),
                          np.array([-20.0, 0.0, 0.0]))
    if not len(known):
        return model

    @F.arrow_udf(T.StructType([T.StructField("tokens", T.LongType()),
                               T.StructField("at", T.ArrayType(T.LongType())),
                               T.StructField("piece", T.ArrayType(T.LongType()))]))
    def chains(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            raw, offsets = utf8(pa.array([text.as_py()], pa.string()))
            starts, stops, _ = word_spans(raw, offsets, PUNCTUATION)
            at, piece = model.known(raw, starts, stops)
            found.append({"tokens": len(starts), "at": at, "piece": piece})
        return pa.array(found, pa.struct([("tokens", pa.int64()), ("at", pa.list_(pa.int64())),
                                          ("piece", pa.list_(pa.int64()))]))

    chosen = (sample.where("label = 1").limit(chain_rows)
              .unionAll(sample.where("label = 0").limit(chain_rows)))
    rows = chosen.select(chains("text").alias("c"), "label").select(
        "c.*", "label").where("tokens > 0").toPandas()
    tokens = rows["tokens"].to_numpy(np.int64)
    starts = np.cumsum(tokens) - tokens
    at = np.concatenate([a + s for a, s in zip(rows["at"], starts)]).astype(np.int64)
    piece = np.concatenate(list(rows["piece"])).astype(np.int64)
    first = np.zeros(tokens.sum(), bool)
    first[starts] = True
    truth = np.zeros(len(first))
    truth[at] = 1

    # Gradient ascent on the log-likelihood: observed minus expected counts.
    steps_seen = np.zeros((2, 2))
    np.add.at(steps_seen, (truth[:-1][~first[1:]].astype(int), truth[1:][~first[1:]].astype(int)), 1)
    usual = np.concatenate([model.weights, [model.lift], model.follow.ravel()])
    theta = usual.copy()
    speed, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        potential = theta[len(known)] + np.bincount(at, theta[:len(known)][piece], len(first))
        chance, steps_expected = marginals(potential, first, theta[-4:].reshape(2, 2))
        gap = truth - chance
        slope = np.concatenate([np.bincount(piece, gap[at], len(known)), [gap.sum()],
                                (steps_seen - steps_expected).ravel()]) - 0.01 * (theta - usual)
        speed, spread = 0.8 * speed + 0.2 * slope, 0.95 * spread + 0.05 * slope**2
        theta = theta + 0.3 * (speed / (1 - 0.8**step)) / (np.sqrt(spread / (1 - 0.95**step)) + 1e-6)
    model.weights, model.lift = theta[:len(known)], float(theta[len(known)])
    model.follow = theta[-4:].reshape(2, 2)

    potential = model.lift + np.bincount(at, model.weights[piece], len(first))
    chance, _ = marginals(potential, first, model.follow)
    features = _document_features(np.add.reduceat(chance, starts), tokens)
    label_column, fitted = rows["label"].to_numpy(float), np.zeros(features.shape[1])
    for _ in range(25):  # Newton steps of a ridge-regularised logistic regression
        score = 1 / (1 + np.exp(-features @ fitted))
        bend = (features * (score * (1 - score))[:, None]).T @ features + 0.05 * np.eye(len(fitted))
        fitted = fitted + np.linalg.solve(bend, features.T @ (label_column - score) - 0.05 * fitted)
    # Toxic documents are rarer in the corpus than among the chains.
    odds = lambda toxic, all_rows: np.log((toxic + 0.5) / (all_rows - toxic + 0.5))
    fitted[0] += odds(sizes.get(1, 0), sum(sizes.values())) - odds(label_column.sum(), len(rows))
    model.calibration = fitted
    return model


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """A struct column: ``score``, each text's probability of being toxic, and ``spans``, the
    ``start`` and ``stop`` characters of its toxic runs of tokens. Texts without tokens, null
    ones too, get the score of a text in which nothing toxic was found."""
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    arrow_span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    @F.arrow_udf(T.StructType([T.StructField("score", T.DoubleType()),
                               T.StructField("spans", T.ArrayType(span))]))
    def tag(texts: pa.Array) -> pa.Array:
        scores, counts = [np.zeros(0)], [np.zeros(1, np.int64)]
        begins, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in pieces(texts):
            raw, offsets = utf8(part)
            starts, stops, first_token = word_spans(raw, offsets, PUNCTUATION)
            at, piece = model.known(raw, starts, stops)
            potential = model.lift + np.bincount(at, model.weights[piece], len(starts))
            first = np.zeros(len(starts), bool)
            first[first_token[:-1][np.diff(first_token) > 0]] = True
            chance, _ = marginals(potential, first, model.follow)
            sums = np.concatenate([[0.0], np.cumsum(chance)])
            scores.append(model.document_scores(np.maximum(np.diff(sums[first_token]), 0),
                                                np.diff(first_token)))
            hot = chance >= 0.5
            opens = hot & (first | ~np.concatenate([[False], hot[:-1]]))
            closes = hot & np.concatenate([first[1:] | ~hot[1:], [True]])[:len(hot)]
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            text_start = np.repeat(characters[offsets[:-1]], np.diff(first_token))
            begins.append(characters[starts[opens]] - text_start[opens])
            ends.append(characters[stops[closes]] - text_start[closes])
            counts.append(np.diff(np.concatenate([[0], np.cumsum(opens)])[first_token]))
        spans = pa.StructArray.from_arrays([np.concatenate(begins), np.concatenate(ends)],
                                           fields=list(arrow_span))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores)),
             pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), spans)],
            names=["score", "spans"])
    return tag(text)
