"""DuckDB SQL that states exactly what some named queries return.

The SQL reads the same tables, registered as views under their names (``tracks``,
``feature_rows``, ``song_files``), and is used by the tests to check the Spark
queries row for row. DuckDB lists are 1-based, so element j of a Spark array is
``l[j + 1]`` here. Long column lists are generated from the schema rules rather
than written out.
"""

from __future__ import annotations

from clusterkit.schema import (
    FEATURE_COLUMNS, KEY, MATRICES, MODEL_INPUTS, SCALARS, SERIES, SONGS_COLUMNS, SONGS_FIELDS,
    TERMS, matrix_mean_columns,
)

_SCALAR_LIST = ", ".join(SCALARS)


def _series_mean(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL OR len({s}) = 0 OR list_count({s}) < len({s}) THEN NULL "
            f"ELSE list_sum(list_transform({s}, lambda x: x::DOUBLE)) / len({s}) END")


def _series_std(s: str) -> str:
    mean = f"(list_sum(list_transform({s}, lambda x: x::DOUBLE)) / len({s}))"
    return (f"CASE WHEN {s} IS NULL OR len({s}) = 0 OR list_count({s}) < len({s}) THEN NULL "
            f"ELSE sqrt(list_sum(list_transform({s}, lambda x: (x::DOUBLE - {mean}) * "
            f"(x::DOUBLE - {mean}))) / len({s})) END")


def _matrix_mean(m: str, j: int) -> str:
    vals = f"list_transform({m}, lambda r: r[{j + 1}]::DOUBLE)"
    return (f"CASE WHEN coalesce(list_count({vals}), 0) = 0 THEN NULL "
            f"ELSE list_sum({vals}) / list_count({vals}) END")


def _matrix_sum(m: str, j: int) -> str:
    return f"coalesce(list_sum(list_transform({m}, lambda r: r[{j + 1}]::DOUBLE)), 0)"


def _matrix_count(m: str, j: int) -> str:
    return f"coalesce(list_count(list_transform({m}, lambda r: r[{j + 1}])), 0)"


def _summaries() -> list[str]:
    cols = [f"{_matrix_mean(m, j)} AS {m}_mean_{j}"
            for m in ("segments_timbre", "segments_pitches") for j in range(12)]
    cols += [f"{_series_mean(s)} AS {s}_mean" for s in SERIES]
    cols += [f"{_series_std(s)} AS {s}_std" for s in SERIES]
    return cols


_SECOND_TERM = "artist_terms[2] AS artist_terms"
_TRAIN_TEST = ("CASE WHEN ('0x' || substr(md5('123:' || filename), 1, 8))::BIGINT "
               "< 0.8 * 4294967296 THEN '{train}' ELSE '{test}' END")


def _not_missing(columns: list[str], float_columns: set[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"{c} IS NOT NULL")
        if c in float_columns:
            parts.append(f"NOT isnan({c})")
    return " AND ".join(parts)


_FLOAT_FEATURES = {c for c in FEATURE_COLUMNS if c not in
                   {KEY, "artist_terms", "key", "mode", "time_signature", "year"}}

SUMMARIES_SQL = (
    f"SELECT filename, {_SECOND_TERM}, {_SCALAR_LIST}, {', '.join(_summaries())} FROM tracks")
SUMMARIZED_SONGS_SQL = f"{SUMMARIES_SQL} WHERE artist_hotttnesss <> 0"

CLEAN_FEATURE_ROWS_SQL = (
    f"SELECT *, {_TRAIN_TEST.format(train='trainSet', test='testSet')} AS split "
    f"FROM ({SUMMARIZED_SONGS_SQL}) s WHERE {_not_missing(FEATURE_COLUMNS, _FLOAT_FEATURES)}")

CLEAN_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS n_rows FROM ({CLEAN_FEATURE_ROWS_SQL}) f"

SERIES_MEANS_SQL = ("SELECT filename, " + ", ".join(f"{_series_mean(s)} AS {s}_mean"
                                                     for s in SERIES) + " FROM tracks")

SERIES_STDS_SQL = ("SELECT filename, " + ", ".join(f"{_series_std(s)} AS {s}_std"
                                                   for s in SERIES) + " FROM tracks")

MATRIX_COLUMN_MEANS_SQL = ("SELECT filename, " + ", ".join(
    f"{_matrix_mean(m, j)} AS {m}_mean_{j}"
    for m in ("segments_timbre", "segments_pitches") for j in range(12)) + " FROM tracks")

SECOND_TERM_SQL = f"SELECT filename, {_SECOND_TERM} FROM tracks"

TIMBRE_SEGMENTS_SQL = (
    "SELECT filename, (pos - 1)::INTEGER AS segment, "
    + ", ".join(f"seg[{j + 1}] AS timbre_{j}" for j in range(12))
    + " FROM (SELECT filename, unnest(segments_timbre) AS seg, "
    "unnest(generate_series(1, len(segments_timbre))) AS pos FROM tracks "
    "WHERE len(segments_timbre) > 0) t")


def _pooled(matrices: tuple[str, ...], where: str) -> str:
    sums = ", ".join(f"{_matrix_sum(m, j)} AS s_{m}_{j}, {_matrix_count(m, j)} AS n_{m}_{j}"
                     for m in matrices for j in range(12))
    rows = ", ".join(f"coalesce(len({m}), 0) AS rows_{m}" for m in matrices)
    means = ", ".join(
        f"CASE WHEN sum(n_{m}_{j}) = 0 THEN NULL ELSE sum(s_{m}_{j}) / sum(n_{m}_{j}) END "
        f"AS {m}_mean_{j}" for m in matrices for j in range(12))
    having = " OR ".join(f"sum(rows_{m}) > 0" for m in matrices)
    return (f"SELECT filename, {means} FROM (SELECT filename, {sums}, {rows} FROM tracks "
            f"WHERE filename IS NOT NULL {where}) p GROUP BY filename HAVING {having}")


POOLED_MATRIX_MEANS_SQL = _pooled(("segments_timbre", "segments_pitches"), "")

FIRST_SONG_TIMBRE_MEANS_SQL = (
    f"SELECT * FROM ({_pooled(('segments_timbre',), '')}) p "
    "ORDER BY filename LIMIT 1")

JOINED_FEATURE_BLOCKS_SQL = (
    "WITH q AS (SELECT * FROM tracks WHERE filename IS NOT NULL AND artist_hotttnesss <> 0), "
    f"base AS (SELECT filename, {_SECOND_TERM}, {_SCALAR_LIST} FROM q), "
    "timbre AS (" + _pooled(("segments_timbre",), "AND artist_hotttnesss <> 0") + "), "
    "pitch AS (" + _pooled(("segments_pitches",), "AND artist_hotttnesss <> 0") + "), "
    "series AS (SELECT filename, " + ", ".join(
        [f"{_series_mean(s)} AS {s}_mean" for s in SERIES]
        + [f"{_series_std(s)} AS {s}_std" for s in SERIES]) + " FROM q) "
    "SELECT " + ", ".join(
        ["base.filename", "base.artist_terms"] + [f"base.{c}" for c in SCALARS]
        + [f"timbre.segments_timbre_mean_{j}" for j in range(12)]
        + [f"pitch.segments_pitches_mean_{j}" for j in range(12)]
        + [f"series.{s}_mean" for s in SERIES] + [f"series.{s}_std" for s in SERIES])
    + " FROM base JOIN timbre USING (filename) JOIN pitch USING (filename) "
    "JOIN series USING (filename)")

HOTNESS_FILTER_SQL = "SELECT * FROM tracks WHERE artist_hotttnesss <> 0"

_SCALAR_FLOATS = {c for c, t in SONGS_FIELDS if c in SCALARS and "Float" in type(t).__name__}
COMPLETE_SCALAR_ROWS_SQL = (
    f"SELECT filename, {_SCALAR_LIST} FROM tracks "
    f"WHERE {_not_missing([KEY, *SCALARS], _SCALAR_FLOATS)}")

FEATURE_SOURCE_SQL = (
    f"SELECT filename, artist_terms, {_SCALAR_LIST}, {', '.join(SERIES)}, "
    "segments_pitches, segments_timbre FROM tracks")

CONFORMED_SONGS_SQL = f"SELECT {', '.join(SONGS_COLUMNS)} FROM tracks"

HASH_SPLIT_SQL = (f"SELECT filename, {_TRAIN_TEST.format(train='train', test='test')} AS split "
                  "FROM tracks WHERE filename IS NOT NULL")

FILE_KEYS_SQL = "SELECT path, regexp_extract(path, '[^/]*$') AS filename FROM song_files"

SONG_FILE_LISTING_SQL = ("SELECT path, modification_time, length FROM song_files "
                         "WHERE suffix(path, '.h5')")

DISTINCT_SONG_ROWS_SQL = (
    f"SELECT DISTINCT {', '.join(SONGS_COLUMNS)} FROM tracks WHERE filename IS NOT NULL")

REPEATED_FILENAMES_SQL = (
    f"SELECT filename, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions FROM "
    f"(SELECT {', '.join(SONGS_COLUMNS)}, count(*) AS c FROM tracks WHERE filename IS NOT NULL "
    f"GROUP BY ALL) v GROUP BY filename HAVING sum(c) >= 2")

TERM_SPLIT_COUNTS_SQL = (
    "SELECT artist_terms AS term, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE split_set = 'trainSet')::BIGINT AS n_train, "
    "count(*) FILTER (WHERE split_set = 'testSet')::BIGINT AS n_test "
    "FROM feature_rows GROUP BY artist_terms")

MODEL_INPUT_COLUMNS_SQL = f"SELECT filename, {', '.join(MODEL_INPUTS)} FROM feature_rows"

ASSEMBLED_FEATURES_SQL = (
    "SELECT filename, split_set, ["
    + ", ".join(f"{c}::DOUBLE" for c in MODEL_INPUTS) + "] AS features FROM feature_rows")

TRAIN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS slot, '{c}' AS feature, min({c})::DOUBLE AS min, "
    f"max({c})::DOUBLE AS max FROM feature_rows WHERE split_set = 'trainSet'"
    for i, c in enumerate(MODEL_INPUTS))


def _scaled(c: str) -> str:
    return (f"CASE WHEN r.max_{c} = r.min_{c} THEN 0.5 "
            f"ELSE ({c}::DOUBLE - r.min_{c}) / (r.max_{c} - r.min_{c}) END")


SCALED_FEATURES_SQL = (
    "WITH r AS (SELECT " + ", ".join(
        f"min({c})::DOUBLE AS min_{c}, max({c})::DOUBLE AS max_{c}" for c in MODEL_INPUTS)
    + " FROM feature_rows WHERE split_set = 'trainSet') "
    "SELECT filename, split_set, [" + ", ".join(_scaled(c) for c in MODEL_INPUTS)
    + "] AS scaled FROM feature_rows, r")

FEATURE_ROWS_SQL = f"SELECT {', '.join(FEATURE_COLUMNS)}, split_set FROM feature_rows"

TRAIN_SPLIT_SQL = (f"SELECT {', '.join(FEATURE_COLUMNS)} FROM feature_rows "
                   "WHERE split_set = 'trainSet'")

SONGS_ROUND_TRIP_SQL = CONFORMED_SONGS_SQL


def _profile_row(name: str, kind) -> str:
    t = type(kind).__name__
    nan = f"count(*) FILTER (WHERE isnan({name}))" if t == "FloatType" else "0"
    zero = (f"count(*) FILTER (WHERE {name} = 0)" if t in ("FloatType", "IntegerType")
            else "0")
    if t == "ArrayType":
        empty = f"count(*) FILTER (WHERE len({name}) = 0)"
    elif t == "StringType":
        empty = f"count(*) FILTER (WHERE {name} = '')"
    else:
        empty = "0"
    return (f"SELECT '{name}' AS column, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS n_null, {nan}::BIGINT AS n_nan, "
            f"{zero}::BIGINT AS n_zero, {empty}::BIGINT AS n_empty FROM tracks")


COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_row(n, t) for n, t in SONGS_FIELDS)


def _size(c: str) -> str:
    return f"coalesce(len({c}), 0)"


def _differ(cols: list[str]) -> str:
    sizes = ", ".join(_size(c) for c in cols)
    return f"greatest({sizes}) <> least({sizes})"


def _width(m: str) -> str:
    return f"coalesce(list_bool_or(list_transform({m}, lambda r: coalesce(len(r), 0) <> 12)), false)"


_DEFECTS = [
    ("filename IS NULL", "missing_filename"),
    (_differ(["artist_terms", "artist_terms_freq", "artist_terms_weight"]), "terms_length"),
    (_differ(["artist_mbtags", "artist_mbtags_count"]), "tags_length"),
    (_differ(["segments_start", "segments_confidence", "segments_loudness_max",
              "segments_loudness_max_time", "segments_loudness_start", "segments_pitches",
              "segments_timbre"]), "segments_length"),
    (_differ(["sections_start", "sections_confidence"]), "sections_length"),
    (_differ(["beats_start", "beats_confidence"]), "beats_length"),
    (_differ(["bars_start", "bars_confidence"]), "bars_length"),
    (_differ(["tatums_start", "tatums_confidence"]), "tatums_length"),
    (_width("segments_pitches"), "pitches_width"),
    (_width("segments_timbre"), "timbre_width"),
]

ROW_DEFECTS_SQL = (
    "SELECT filename, problems FROM (SELECT filename, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for cond, code in _DEFECTS)
    + "], lambda x: x IS NOT NULL)) AS problems FROM tracks) d WHERE len(problems) > 0")

# The separators a word list is split at: space, tab, newline, vertical tab, form
# feed and carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"


def _tokens(c: str) -> str:
    low = f"lower({c})"
    trimmed = f"regexp_replace({low}, '{_WS}+$', '')"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {low} = '' THEN [''] "
            f"WHEN {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({trimmed}, '{_WS}') END")


WORD_LISTS_SQL = ("SELECT filename, " + ", ".join(
    f"{_tokens(c)} AS {c}_words" for c in ("artist_id", "artist_name", "title"))
    + " FROM tracks")

_LOSS_CAUSES = {c: f"{c} IS NULL" for c in (KEY, TERMS)} | {
    c: " OR ".join(f"{part} IS NULL OR isnan({part}::DOUBLE)" for part in parts)
    for c, parts in ({c: [c] for c in SCALARS} | {s: [f"{s}_mean", f"{s}_std"] for s in SERIES}
                     | {m: matrix_mean_columns(m) for m in MATRICES}).items()}
_LOSS_CAUSES["artist_hotttnesss"] += " OR artist_hotttnesss = 0"
LOST_SONGS_SQL = ("SELECT concat_ws(',', " + ", ".join(
    f"CASE WHEN {lost} THEN '{c}' END" for c, lost in sorted(_LOSS_CAUSES.items()))
    + f") AS causes, count(*) AS n_rows FROM ({SUMMARIES_SQL}) GROUP BY 1")

# Query name -> SQL stating its exact result.
RESULT_SQL: dict[str, str] = {
    "file_basename": FILE_KEYS_SQL,
    "scan_song_files": SONG_FILE_LISTING_SQL,
    "conform_songs_schema": CONFORMED_SONGS_SQL,
    "select_feature_columns": FEATURE_SOURCE_SQL,
    "filter_nonzero_hotness": HOTNESS_FILTER_SQL,
    "drop_incomplete_rows": COMPLETE_SCALAR_ROWS_SQL,
    "pick_second_term": SECOND_TERM_SQL,
    "series_means": SERIES_MEANS_SQL,
    "series_stds": SERIES_STDS_SQL,
    "matrix_column_means": MATRIX_COLUMN_MEANS_SQL,
    "explode_timbre_segments": TIMBRE_SEGMENTS_SQL,
    "pooled_matrix_means": POOLED_MATRIX_MEANS_SQL,
    "preview_first_song": FIRST_SONG_TIMBRE_MEANS_SQL,
    "drop_raw_arrays": SUMMARIZED_SONGS_SQL,
    "join_feature_blocks": JOINED_FEATURE_BLOCKS_SQL,
    "featurize_songs": CLEAN_FEATURE_ROWS_SQL,
    "count_clean_songs": CLEAN_ROW_COUNT_SQL,
    "split_train_test": HASH_SPLIT_SQL,
    "dedupe_songs": DISTINCT_SONG_ROWS_SQL,
    "duplicate_filenames": REPEATED_FILENAMES_SQL,
    "term_song_counts": TERM_SPLIT_COUNTS_SQL,
    "select_model_inputs": MODEL_INPUT_COLUMNS_SQL,
    "assemble_features": ASSEMBLED_FEATURES_SQL,
    "fit_feature_ranges": TRAIN_RANGES_SQL,
    "minmax_scale_features": SCALED_FEATURES_SQL,
    "write_feature_splits": FEATURE_ROWS_SQL,
    "write_feature_parquet": FEATURE_ROWS_SQL,
    "read_feature_split": TRAIN_SPLIT_SQL,
    "write_songs_json": SONGS_ROUND_TRIP_SQL,
    "column_quality_profile": COLUMN_PROFILE_SQL,
    "validate_song_rows": ROW_DEFECTS_SQL,
    "explain_lost_songs": LOST_SONGS_SQL,
    "tokenize_text_fields": WORD_LISTS_SQL,
}
