"""Chat formatting: conversations as single training strings with a loss mask.

Each turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Control strings that occur inside a text get a backslash after their first
character, and one more where backslashes stand there already, so that a formatted string
can be read back exactly.

All conversations of an Arrow batch are assembled at once: the lengths of the parts give
their places, and each column of parts is copied into one buffer by index.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.words import utf8

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; none may stand in a formatted text unescaped.
CONTROL_STRINGS = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]")

_REST = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_PLAIN, _ESCAPED = rf"([<\[])(\\*)({_REST})", rf"([<\[])\\(\\*)({_REST})"
_TURN = re.compile(rf"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.S)

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
FORMATTED = T.StructType([T.StructField("formatted", T.StringType()),
                          T.StructField("loss_spans", T.ArrayType(SPAN))])


def escaped(texts: pa.Array) -> pa.Array:
    """Texts in which no control string stands any more; null becomes empty."""
    return pc.replace_substring_regex(texts.cast(pa.string()).fill_null(""), _PLAIN, r"\1\\\2\3")


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(_ESCAPED, r"\1\2\3", text)


def _role(roles: pa.Array) -> pa.Array:
    # A role ends at the line break, so line breaks within it are written as \n.
    roles = pc.replace_substring(roles.cast(pa.string()).fill_null(""), "\\", "\\\\")
    return escaped(pc.replace_substring(roles, "\n", "\\n"))


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
    return [(plain(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted strings and, for each, the character spans of its assistant texts.

    ``turns`` lists the ``role`` and ``text`` of each conversation's turns in order."""
    offsets = turns.offsets.to_numpy()
    flat = turns.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    n = len(flat)
    fixed = lambda text: utf8(pa.array([text] * n, pa.string()))
    parts = [fixed(OPEN), utf8(_role(flat.field("role"))), fixed("\n"),
             utf8(escaped(flat.field("text"))), fixed(CLOSE + "\n")]
    lengths = np.column_stack([np.diff(ends) for _, ends in parts])
    places = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(places[-1], np.uint8)
    for column, (raw, ends) in enumerate(parts):
        shift = places[:-1].reshape(lengths.shape)[:, column] - ends[:-1]
        out[np.arange(len(raw)) + np.repeat(shift, lengths[:, column])] = raw
    turn_places = places[::len(parts)]
    formatted = pa.LargeStringArray.from_buffers(
        len(turns), pa.py_buffer(turn_places[offsets].astype(np.int64)), pa.py_buffer(out))

    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learnt = pc.equal(flat.field("role"), "assistant").fill_null(False).to_numpy(zero_copy_only=False)
    text_places = places[3::len(parts)]
    begins = characters[np.repeat(turn_places[offsets[:-1]], np.diff(offsets))]
    starts = (characters[text_places] - begins)[learnt]
    stops = (characters[text_places + lengths[:, 3]] - begins)[learnt]
    counts = np.concatenate([[0], np.cumsum(learnt)])[offsets]
    spans = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(stops, pa.int64())],
                                       names=["start", "stop"])
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)


@F.arrow_udf(FORMATTED)
def _assembled(turns: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(assemble(turns)), names=["formatted", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` string and its ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, ties by
    role and text; repeated rows are repeated turns. Null roles and texts count as empty, and
    rows without a conv_id form one conversation. A span covers the characters ``start`` to
    before ``stop`` of the formatted string; only assistant texts are under the loss.
    """
    return (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", _assembled("turns").alias("chat")).select("conv_id", "chat.*"))


@F.arrow_udf(T.StructType([
    T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
    T.StructField("formatted_chars", T.LongType())]))
def _digests(formatted: pa.Array, loss_spans: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(formatted.to_pylist(), loss_spans.to_pylist()):
        turns = parse_chat(text)
        said = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss = "".join(unescaped(text[span["start"]:span["stop"]]) for span in spans)
        rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss),
                     sha256(loss.encode()).hexdigest(), len(text)))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.StructArray.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its number of turns, the
    SHA-256 of their roles and texts, the length and SHA-256 of the text under the loss, and
    the length of the formatted string, all in characters."""
    return (format_conversations(turns)
            .select("conv_id", _digests("formatted", "loss_spans").alias("d")).select("conv_id", "d.*"))
