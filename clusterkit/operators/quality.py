"""Data quality over the songs table: profiles, repeats and structural checks.

All of these are single aggregations or row-local checks. Exact repeats are removed
by grouping on the full row, which Spark partially aggregates on the map side, so a
heavily repeated song collapses before the shuffle. Counting versions needs no
rows at all: a 128-bit fingerprint per row stands in for the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.functions.arrays import null_safe_size
from clusterkit.operators.featurize import HOTNESS, summarize_songs_once
from clusterkit.schema import (
    KEY, MATRICES, SCALARS, SERIES, SONGS_COLUMNS, SONGS_FIELDS, TERMS, matrix_mean_columns,
)


def _is_numeric(kind: T.DataType) -> bool:
    return isinstance(kind, (T.FloatType, T.DoubleType, T.IntegerType, T.LongType))


def column_profile(songs: DataFrame, fields=SONGS_FIELDS) -> DataFrame:
    """Per column: rows, NULLs, NaNs (float scalars), zeros (numeric scalars) and empties.

    Empty means an array of size 0 or the string ''; a string of spaces is not empty.
    One pass computes every count; the wide row is then stacked to one row per column.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, kind) in enumerate(fields):
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_null{i}"))
        nan = F.count(F.when(F.isnan(c), 1)) if isinstance(kind, (T.FloatType, T.DoubleType)) \
            else F.lit(0).cast("long")
        aggs.append(nan.alias(f"_nan{i}"))
        zero = F.count(F.when(c == 0, 1)) if _is_numeric(kind) else F.lit(0).cast("long")
        aggs.append(zero.alias(f"_zero{i}"))
        if isinstance(kind, T.ArrayType):
            empty = F.count(F.when(F.size(c) == 0, 1))
        elif isinstance(kind, T.StringType):
            empty = F.count(F.when(c == "", 1))
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"_empty{i}"))
    wide = songs.agg(*aggs)
    entries = ", ".join(
        f"'{name}', `_null{i}`, `_nan{i}`, `_zero{i}`, `_empty{i}`"
        for i, (name, _) in enumerate(fields))
    stacked = wide.select(F.col("_rows").alias("n_rows"), F.expr(
        f"stack({len(fields)}, {entries}) as (column, n_null, n_nan, n_zero, n_empty)"))
    return stacked.select("column", "n_rows", *[F.col(c).cast("long").alias(c) for c in
                                                ("n_null", "n_nan", "n_zero", "n_empty")])


def dedupe(songs: DataFrame) -> DataFrame:
    """One copy of each group of exactly repeated rows; rows with a NULL key are dropped.

    NULL equals NULL and NaN equals NaN when comparing rows; arrays compare element
    by element. Rows that share a key but differ anywhere all stay. Rows are compared
    by a 128-bit fingerprint, and the surviving copy keeps its own values.
    """
    named = dict(zip(("_fp1", "_fp2"), row_fingerprint(songs)))
    return (songs.where(F.col(KEY).isNotNull()).withColumns(named)
            .dropDuplicates(list(named)).drop(*named))


def _layout(value: Column, kind: T.DataType) -> Column:
    """What a hash of the value leaves out: where it is NULL and how its arrays are cut."""
    if not isinstance(kind, T.ArrayType):
        return value.isNull()
    if isinstance(kind.elementType, T.ArrayType):
        return F.transform(value, lambda row: F.struct(F.size(row), _layout(row, kind.elementType)))
    nulls = F.when(F.exists(value, lambda v: v.isNull()), F.transform(value, lambda v: v.isNull()))
    return F.struct(F.coalesce(F.size(value), F.lit(-1)), nulls)


def row_fingerprint(songs: DataFrame) -> list[Column]:
    """Two independently seeded 64-bit hashes of a row's values and of their layout, so that
    NULL differs from an empty array and values differ from the same ones in other places."""
    cols = [F.col(c) for c in songs.columns]
    cols += [_layout(F.col(f.name), f.dataType) for f in songs.schema.fields]
    cols += [F.isnull(f.name) for f in songs.schema.fields if isinstance(f.dataType, T.ArrayType)]
    return [F.xxhash64(*cols).alias("_fp1"), F.xxhash64(F.lit("fp2"), *cols).alias("_fp2")]


def duplicate_keys(songs: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with their row count and number of distinct versions.

    A version is identified by a 128-bit fingerprint of the whole row, so the
    shuffle carries the key and two longs per distinct row instead of the rows and
    their arrays; partial aggregation collapses repeated rows before it.
    """
    versions = (songs.where(F.col(KEY).isNotNull())
                .select(KEY, *row_fingerprint(songs))
                .groupBy(KEY, "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_copies")))
    per_key = versions.groupBy(KEY).agg(F.sum("_copies").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") >= 2).select(
        KEY, F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))


# Parallel arrays that must have equal sizes, with the defect code for each group.
LENGTH_GROUPS = [
    ("terms_length", ["artist_terms", "artist_terms_freq", "artist_terms_weight"]),
    ("tags_length", ["artist_mbtags", "artist_mbtags_count"]),
    ("segments_length", ["segments_start", "segments_confidence", "segments_loudness_max",
                         "segments_loudness_max_time", "segments_loudness_start",
                         "segments_pitches", "segments_timbre"]),
    ("sections_length", ["sections_start", "sections_confidence"]),
    ("beats_length", ["beats_start", "beats_confidence"]),
    ("bars_length", ["bars_start", "bars_confidence"]),
    ("tatums_length", ["tatums_start", "tatums_confidence"]),
]
WIDTH_CHECKS = [("pitches_width", "segments_pitches"), ("timbre_width", "segments_timbre")]


def _sizes_differ(columns: list[str]) -> Column:
    sizes = [null_safe_size(c) for c in columns]
    return F.greatest(*sizes) != F.least(*sizes)


def _bad_width(matrix: str, width: int = 12) -> Column:
    return F.coalesce(F.exists(F.col(matrix),
                               lambda row: F.coalesce(F.size(row), F.lit(0)) != width),
                      F.lit(False))


def defects(songs: DataFrame) -> Column:
    """The sorted distinct defect codes of a row, as array<string> (empty when clean)."""
    checks = [(F.col(KEY).isNull(), "missing_filename")]
    checks += [(_sizes_differ(cols), code) for code, cols in LENGTH_GROUPS]
    checks += [(_bad_width(m), code) for code, m in WIDTH_CHECKS]
    flagged = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def with_defects(songs: DataFrame, output: str = "problems") -> DataFrame:
    return songs.withColumn(output, defects(songs))


def split_valid(songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with the 55 columns, defective rows with filename and problems)."""
    checked = with_defects(songs)
    clean = checked.where(F.size("problems") == 0).select(*SONGS_COLUMNS)
    bad = checked.where(F.size("problems") > 0).select(KEY, "problems")
    return clean, bad


def loss_causes(songs: DataFrame) -> DataFrame:
    """Rows per combination of ``causes`` that keep songs out of the feature table.

    A cause is a column that is missing, or whose summary is; for artist hotness, 0 too. Names
    stand in binary order, joined by commas; rows that are kept have an empty text.
    """
    summaries = ({c: [c] for c in (KEY, TERMS, *SCALARS)}
                 | {s: [f"{s}_mean", f"{s}_std"] for s in SERIES}
                 | {m: matrix_mean_columns(m) for m in MATRICES})

    def lost(column: str) -> Column:
        missing = [F.col(c).isNull() if c in (KEY, TERMS) else F.col(c).isNull() | F.isnan(c)
                   for c in summaries[column]]
        return reduce(Column.__or__, missing + [F.col(c) == 0 for c in (HOTNESS,) if c == column])

    names = F.array_compact(F.array(*(F.when(lost(c), c) for c in sorted(summaries))))
    return (summarize_songs_once(songs).groupBy(F.array_join(names, ",").alias("causes"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
