"""Quality rules for documents, applied as a cascade that ends at the first rule broken.

A document passes if it breaks no rule, so the order of the rules doesn't matter to the result,
only to the time it takes. Each rule's cost is timed on a sample, and the rules are ordered by
how many of the documents still left they reject per second. Everything runs as built-in column
functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WINDOW_WORDS = 5
SAMPLE_ROWS = 1000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda in it reads it often."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: its runs of characters other than white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t-\r]+"))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``window`` words that the text holds at least twice, its
    first occurrence included.

    Windows are compared by 64-bit hashes. Sorting brings equal ones together, so the work
    follows the length of the text however often it repeats itself.
    """
    def covered(places: Column) -> Column:
        # A window adds the words that the one before it has not covered yet.
        start = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        return F.aggregate(places, start, lambda done, at: F.struct(
            (done["words"] + F.least(at - done["last"], F.lit(window))).alias("words"), at.alias("last")),
            lambda done: done["words"])

    def repeats(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(windows, a)["hash"] == F.get(windows, b)["hash"], F.lit(False))
        found = F.filter(windows, lambda _, i: same(i, i - 1) | same(i, i + 1))
        return covered(F.sort_array(F.transform(found, lambda w: w["at"])))

    def compare(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bound(F.sort_array(placed), repeats))

    def hashed(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(window))))

    return F.when(F.size(words) <= window, 0).otherwise(
        bound(words, lambda own: bound(hashed(own), compare))).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that rules build on: ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier one) and ``n_repeat_words``; also the ``words``. A null text counts as empty."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                     lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return (docs.withColumns({"words": words_of(F.col(text)), "lines": lines})
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
                "n_lines": F.size("lines").cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("words")),
            }).drop("lines"))


def base_failed() -> Column:
    """Too short, or more than a fifth of it repeats itself."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in runs that match."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def default_rules(text: str = "text") -> dict[str, Column]:
    """What a good document looks like, by name, over the columns of ``measured``. The limits are
    wide: they suit prose in any language that puts spaces between words."""
    body, n = F.col(text), F.col("n_words")
    return {
        "few symbols": 10 * F.col("n_symbols") <= n,
        "words of usual length": F.col("word_chars").between(2 * n, 15 * n),
        "few repeated lines": 2 * F.col("n_dup_lines") <= F.col("n_lines"),
        # Long texts repeat common words, so no more than 24 different ones are asked for.
        "varied words": 5 * F.size(F.array_distinct("words")) >= 3 * F.least(n, F.lit(40)),
        "mostly letters and digits":
            5 * _count(body, r"[^\p{L}\p{M}\p{N} \t-\r]+") <= F.col("word_chars"),
        "not shouted": 2 * _count(body, r"\p{Lu}+") <= F.col("word_chars"),
        "few exclamations": 10 * F.regexp_count(body, F.lit("[!?]")) <= 3 * n,
    }


@dataclass(frozen=True)
class TimedRule:
    name: str
    seconds: float
    """Time over the sample."""
    rejected: int
    """Sampled documents that it rejects after the rules before it."""


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[TimedRule]:
    """The rules in the order in which a cascade should try them.

    One pass over ``sample`` times every rule on every row and counts each combination of
    outcomes. The next rule is always the one that rejects most of what is left per second;
    those that reject nothing more come last, the cheapest first.
    """
    clock = lambda: F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    # Spark computes what several rules share ahead of all of them, which no clock would see, but
    # it leaves alone what stands under a condition. A clock reading is never null.
    alone = lambda rule: F.coalesce(F.when(clock().isNotNull(), rule), F.lit(False))
    timed = sample.select(*(F.struct(clock().alias("begin"), alone(rule).alias("ok"),
                                     clock().alias("end")).alias(f"r{i}")
                            for i, rule in enumerate(rules.values())))
    numbers = range(len(rules))
    combinations = timed.groupBy(*(F.col(f"r{i}.ok").alias(f"ok{i}") for i in numbers)).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.col(f"r{i}.end") - F.col(f"r{i}.begin")).alias(f"ns{i}") for i in numbers)).collect()
    seconds = [max(1, sum(row[f"ns{i}"] for row in combinations)) / 1e9 for i in numbers]
    names, waiting, order = list(rules), set(numbers), []
    while waiting:
        rejected = {i: sum(row["n"] for row in combinations if not row[f"ok{i}"]) for i in waiting}
        best = max(waiting, key=lambda i: (rejected[i] / seconds[i], -seconds[i], -i))
        order.append(TimedRule(names[best], seconds[best], rejected[best]))
        combinations = [row for row in combinations if row[f"ok{best}"]]
        waiting.remove(best)
    return order


def cascade(rules: dict[str, Column], order: list[TimedRule]) -> Column:
    """Whether a row keeps all rules. Rules after the first broken one are not evaluated; a rule
    that gives null counts as broken."""
    verdict = F.lit(True)
    for rule in reversed(order):
        verdict = F.when(F.coalesce(rules[rule.name], F.lit(False)), verdict).otherwise(False)
    return verdict


def judged(docs: DataFrame, text: str = "text", rules: dict[str, Column] | None = None,
           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the counts of ``measured``, ``base_failed`` and ``kept``.

    Every document gets its counts; only those that pass the base rule go through the others.
    The first ``sample_rows`` documents of the table are the sample that the rules are timed on; it
    decides their order, never their outcome. Columns of ``docs`` named like one of the new ones
    are replaced, and a column ``words`` is left out.
    """
    rules = default_rules(text) if rules is None else rules
    head = docs.select(text).limit(sample_rows).collect()
    sample = measured(docs.sparkSession.createDataFrame(head, f"`{text}` string"), text)
    order = order_rules(sample.where(~base_failed()), rules)
    return (measured(docs, text).withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(cascade(rules, order)))
            .drop("words"))
