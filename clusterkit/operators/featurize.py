"""Featurization: songs table rows to flat feature rows.

A song's ragged arrays are summarized on the row itself (matrix column means,
series means and population standard deviations), so featurizing is a single
narrow stage: one scan, no shuffle, no Python. The block operators at the end
reproduce the original three-way join on filename for comparison and auditing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clusterkit.functions.arrays import (
    array_mean, array_std, array_sum, element_or_null, matrix_column_mean,
    matrix_column_totals, mean_from_totals, null_safe_size, pick_term, std_around,
)
from clusterkit.functions.split import split_label
from clusterkit.schema import (
    FEATURE_COLUMNS, FEATURE_SOURCE_COLUMNS, KEY, MATRICES, MATRIX_WIDTH, PITCH_MEANS, SCALARS,
    SERIES, SERIES_MEANS, SERIES_STDS, SUMMARY_COLUMNS, TERMS, TEST_SET, TIMBRE_MEANS,
    TRAIN_SET,
)

HOTNESS = "artist_hotttnesss"


def select_feature_columns(songs: DataFrame) -> DataFrame:
    """Keep the 26 columns featurization reads: key, term list, 14 scalars, 8 series, 2 matrices."""
    return songs.select(*FEATURE_SOURCE_COLUMNS)


def filter_nonzero(df: DataFrame, column: str = HOTNESS) -> DataFrame:
    """Drop rows whose value is 0, -0.0 or NULL; NaN is kept since NaN is not 0."""
    return df.where(F.col(column) != 0)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows holding NULL or NaN in any of ``columns`` (all columns by default).

    Infinity, 0 and -0.0 are values and are kept.
    """
    return df.dropna(how="any", subset=columns)


def matrix_means(matrix: str, width: int = MATRIX_WIDTH) -> list[Column]:
    """Column means of a matrix as self-contained expressions (one pair of passes each)."""
    return [matrix_column_mean(matrix, j).alias(f"{matrix}_mean_{j}") for j in range(width)]


def series_means() -> list[Column]:
    return [array_mean(s).alias(f"{s}_mean") for s in SERIES]


def series_stds() -> list[Column]:
    return [array_std(s).alias(f"{s}_std") for s in SERIES]


def _totals_columns(matrices: tuple[str, ...] = MATRICES) -> list[Column]:
    cols = []
    for m in matrices:
        sums, counts = matrix_column_totals(m, MATRIX_WIDTH)
        cols += [sums.alias(f"_{m}_sums"), counts.alias(f"_{m}_counts")]
    return cols


def _means_from_totals(matrices: tuple[str, ...] = MATRICES) -> list[Column]:
    return [mean_from_totals(f"_{m}_sums", f"_{m}_counts", j).alias(f"{m}_mean_{j}")
            for m in matrices for j in range(MATRIX_WIDTH)]


def matrix_column_means(songs: DataFrame) -> DataFrame:
    """Key plus the 12 timbre and 12 pitch column means of each row, on its own."""
    return songs.select(F.col(KEY), *_totals_columns()).select(KEY, *_means_from_totals())


def _with_totals(songs: DataFrame, term_index: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Key, one term, scalars, the raw series, series sums and per-matrix column totals.

    The totals and sums are computed here once; the next projection reads each of
    them several times, and Catalyst does not copy an expensive expression into a
    projection that reads it more than once.
    """
    return songs.select(F.col(KEY), pick_term(TERMS, term_index).alias(TERMS),
                        *[F.col(c) for c in SCALARS], *[F.col(s) for s in SERIES],
                        *[array_sum(s).alias(f"_{s}_sum") for s in SERIES],
                        *_totals_columns(), *carry)


def _series_from_sums() -> list[Column]:
    means = {s: F.try_divide(F.col(f"_{s}_sum"), F.size(s).cast("double")) for s in SERIES}
    return ([means[s].alias(f"{s}_mean") for s in SERIES]
            + [std_around(s, means[s]).alias(f"{s}_std") for s in SERIES])


def summarize_songs(songs: DataFrame, term_index: int = 1) -> DataFrame:
    """One summary row per input row: key, one term, 14 scalars and 48 array summaries.

    The 10 raw array columns are gone from the result. Rows are never pooled, even
    when they share a key.
    """
    return _with_totals(songs, term_index).select(
        KEY, TERMS, *SCALARS, *_means_from_totals(), *_series_from_sums())


def summarize_songs_once(songs: DataFrame, term_index: int = 1,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """``summarize_songs`` with its array summaries evaluated exactly once per row.

    A filter on summary columns (such as dropping incomplete rows) would otherwise be
    pushed below the projection, and Catalyst would evaluate every array summary
    twice: once in the filter and once in the projection. Producing the summaries
    from a one-element generator fences them: filters on generated columns stay
    above the generator, which runs the expressions a single time.
    """
    summaries = [*_means_from_totals(), *_series_from_sums()]
    return _with_totals(songs, term_index, carry).select(
        KEY, TERMS, *SCALARS, F.inline(F.array(F.struct(*summaries))), *carry)


def featurize(songs: DataFrame, split_column: str = "split", term_index: int = 1,
              train_fraction: float = 0.8, seed: int = 123,
              labels: tuple[str, str] = (TRAIN_SET, TEST_SET),
              carry: tuple[str, ...] = ()) -> DataFrame:
    """Songs table to clean feature rows with a repeatable train/test label.

    Keeps rows whose artist hotness is not 0 or NULL, summarizes each row on its
    own, drops rows with NULL or NaN in any of the 56 feature columns, and labels
    each row by the hash of its key. Columns named in ``carry`` come along unchanged.
    """
    summarized = summarize_songs_once(filter_nonzero(songs), term_index, carry)
    clean = drop_incomplete(summarized, FEATURE_COLUMNS)
    return clean.withColumn(
        split_column, split_label(KEY, labels[0], labels[1], train_fraction, seed)
    )


def group_mean(df: DataFrame, key: str = KEY) -> DataFrame:
    """Per key, the mean of every numeric column (NULLs skipped), named ``avg_<column>``.

    Partial averages are combined on the map side, so a key held by many rows sends
    one partial row per task through the shuffle.
    """
    numeric = [f.name for f in df.schema.fields
               if f.name != key and isinstance(f.dataType, NumericType)]
    return df.groupBy(key).agg(*[F.avg(c).alias(f"avg_{c}") for c in numeric])


def preview_rows(df: DataFrame, key: str = KEY, n: int = 1) -> DataFrame:
    """The first ``n`` rows by key: a repeatable look at an intermediate table.

    Spark plans this as a per-partition top-n followed by a merge of n rows per task.
    """
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def explode_matrix(songs: DataFrame, matrix: str = "segments_timbre", prefix: str = "timbre",
                   width: int = MATRIX_WIDTH) -> DataFrame:
    """One row per matrix row: key, 0-based position and the first ``width`` values.

    A NULL or empty matrix gives no rows; missing positions are NULL.
    """
    exploded = songs.select(F.col(KEY), F.posexplode(matrix).alias("segment", "_row"))
    return exploded.select(
        F.col(KEY), F.col("segment").cast("int").alias("segment"),
        *[element_or_null("_row", j).alias(f"{prefix}_{j}") for j in range(width)],
    )


def _matrix_partials(matrix: str, width: int) -> list[Column]:
    """Per-row column totals of a matrix plus its number of rows."""
    sums, counts = matrix_column_totals(matrix, width)
    return [null_safe_size(matrix).cast("long").alias(f"_{matrix}_rows"),
            sums.alias(f"_{matrix}_sums"), counts.alias(f"_{matrix}_counts")]


def pooled_matrix_means(songs: DataFrame, matrices: tuple[str, ...] = ("segments_timbre",
                                                                     "segments_pitches"),
                        width: int = MATRIX_WIDTH) -> DataFrame:
    """Column means over all segments of all rows sharing a key.

    Each row is reduced to per-column sums and counts first, so the shuffle carries
    one small row per song rather than one row per segment, and the aggregation is
    partial on the map side. Keys with no segment in any of ``matrices`` are absent.
    """
    partial = songs.where(F.col(KEY).isNotNull()).select(
        F.col(KEY), *[c for m in matrices for c in _matrix_partials(m, width)])
    aggs = []
    for m in matrices:
        aggs.append(F.sum(f"_{m}_rows").alias(f"_{m}_rows"))
        for j in range(width):
            total = F.sum(element_or_null(f"_{m}_sums", j))
            count = F.sum(element_or_null(f"_{m}_counts", j)).cast("double")
            aggs.append(F.try_divide(total, count).alias(f"{m}_mean_{j}"))
    pooled = partial.groupBy(KEY).agg(*aggs)
    has_segment = None
    for m in matrices:
        cond = F.col(f"_{m}_rows") > 0
        has_segment = cond if has_segment is None else (has_segment | cond)
    return pooled.where(has_segment).select(
        KEY, *[f"{m}_mean_{j}" for m in matrices for j in range(width)],
        *[F.col(f"_{m}_rows") for m in matrices])


def matrix_block(songs: DataFrame, matrix: str, width: int = MATRIX_WIDTH) -> DataFrame:
    """Pooled column means of one matrix for keys with at least one segment in it."""
    pooled = pooled_matrix_means(songs, (matrix,), width)
    return pooled.where(F.col(f"_{matrix}_rows") > 0).drop(f"_{matrix}_rows")


def first_song_timbre_means(songs: DataFrame) -> DataFrame:
    """Pooled timbre means of the smallest key that has at least one timbre segment.

    The smallest key is found with a global minimum, and only its rows are pooled,
    so the whole table is never grouped to show one row.
    """
    candidates = songs.where(F.col(KEY).isNotNull() & (null_safe_size("segments_timbre") > 0))
    first = candidates.agg(F.min(KEY).alias(KEY)).where(F.col(KEY).isNotNull())
    rows = songs.join(F.broadcast(first), KEY, "left_semi")
    return matrix_block(rows, "segments_timbre")


def join_feature_blocks(songs: DataFrame, term_index: int = 1) -> DataFrame:
    """Reassemble base columns with timbre, pitch and series blocks by inner joins on key.

    This keeps the original featurization's semantics: matrix means are pooled over
    all rows sharing a key, a key missing from a block is lost, and a key held by d
    rows yields d*d rows (each base row with each series row). No NULL or NaN
    filtering happens here.
    """
    rows = filter_nonzero(songs.where(F.col(KEY).isNotNull()))
    base = rows.select(KEY, pick_term(TERMS, term_index).alias(TERMS), *SCALARS)
    series = rows.select(KEY, *series_means(), *series_stds())
    pooled = pooled_matrix_means(rows)
    blocks = pooled.where((F.col("_segments_timbre_rows") > 0)
                          & (F.col("_segments_pitches_rows") > 0))
    joined = base.join(blocks, KEY, "inner").join(series, KEY, "inner")
    return joined.select(KEY, TERMS, *SCALARS, *TIMBRE_MEANS, *PITCH_MEANS,
                         *SERIES_MEANS, *SERIES_STDS)


__all__ = [
    "select_feature_columns", "filter_nonzero", "drop_incomplete", "summarize_songs",
    "featurize", "explode_matrix", "pooled_matrix_means", "matrix_block",
    "first_song_timbre_means", "join_feature_blocks", "SUMMARY_COLUMNS",
]
