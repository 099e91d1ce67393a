"""Quality scores from a generalised additive model over measures of the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.additive import AdditiveModel, fit_additive
from clusterkit.llm.samples import labelled_sample
from clusterkit.llm.words import pieces, utf8, word_hashes, word_spans

MEASURES = ("words", "word_length", "capitals", "digits", "symbols", "marks", "letters_beyond_ascii",
            "line_length", "distinct_words", "repeated_next", "distinct_lines", "commonest_word")
SAMPLE_ROWS = 20_000

_CLASSES = [np.array([chr(b) in chars for b in range(256)]) for chars in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*+/<=>@\\^_`{|}~", "!?.,;:()[]'\"-")]
_CLASSES.append(np.arange(256) >= 0xC0)


def _distinct(hashes: np.ndarray) -> tuple[int, int]:
    """Number of distinct values, and how often the commonest occurs."""
    if not len(hashes):
        return 0, 0
    ordered = np.sort(hashes)
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    return len(firsts) - 1, int(np.diff(firsts).max())


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text. An empty or null text measures 0 throughout."""
    out = [np.zeros((0, len(MEASURES)))]
    newline = np.arange(256) == 10
    for part in pieces(texts):
        raw, offsets = utf8(part)
        starts, stops, first = word_spans(raw, offsets)
        line_starts, line_stops, first_line = word_spans(raw, offsets, newline)
        words, lines = word_hashes(raw, starts, stops), word_hashes(raw, line_starts, line_stops)
        size = np.maximum(np.diff(offsets), 1)
        count = np.diff(first)
        rows = np.zeros((len(part), len(MEASURES)))
        rows[:, 0] = np.log1p(count)
        letters = np.concatenate([[0], np.cumsum(stops - starts)])
        rows[:, 1] = np.diff(letters[first]) / np.maximum(count, 1)
        for j, held in enumerate(_CLASSES, start=2):
            rows[:, j] = np.diff(np.concatenate([[0], np.cumsum(held[raw])])[offsets]) / size
        rows[:, 7] = np.log1p(size / np.maximum(np.diff(first_line), 1)) * (count > 0)
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])
        for i, (a, b, c, d) in enumerate(zip(first[:-1], first[1:], first_line[:-1], first_line[1:])):
            if b > a:
                kinds, most = _distinct(words[a:b])
                rows[i, 8] = kinds / (b - a)
                rows[i, 9] = (same[b] - same[a + 1]) / (b - a)
                rows[i, 10] = _distinct(lines[c:d])[0] / max(d - c, 1)
                rows[i, 11] = most / (b - a)
        out.append(rows)
    return np.concatenate(out)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def measures(texts: pa.Array) -> pa.Array:
    """``measure`` as a column."""
    return pa.array(list(measure(texts)), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from at most ``sample_rows`` labelled documents that are not held out.

    Only their measures reach the driver."""
    rows = (labelled_sample(docs, labels, label, sample_rows)
            .select(measures("text").alias("measures"), "label").toPandas())
    features = np.array(rows["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit_additive(features, rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """A column with each text's probability of good quality; empty and null texts have one."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(measure(texts)), pa.float64())
    return score(text)
