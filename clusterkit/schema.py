"""Declared schemas and column roles of the songs table and the feature table.

The songs table has one row per song file and 55 nullable columns. Featurization
keeps 26 of them, summarizes the arrays, and produces a flat feature row whose 49
numeric model inputs feed scaling, k-means and PCA.
"""

from __future__ import annotations

from pyspark.sql import types as T

_F = T.FloatType()
_I = T.IntegerType()
_S = T.StringType()
_AF = T.ArrayType(T.FloatType())
_AS = T.ArrayType(T.StringType())
_AI = T.ArrayType(T.IntegerType())
_AAF = T.ArrayType(T.ArrayType(T.FloatType()))

# The 55 columns of the songs table, in declared order, with their types.
SONGS_FIELDS: list[tuple[str, T.DataType]] = [
    ("filename", _S),
    ("artist_familiarity", _F),
    ("artist_hotttnesss", _F),
    ("artist_id", _S),
    ("artist_mbid", _S),
    ("artist_playmeid", _I),
    ("artist_7digitalid", _I),
    ("artist_latitude", _F),
    ("artist_longitude", _F),
    ("artist_location", _S),
    ("artist_name", _S),
    ("release", _S),
    ("release_7digitalid", _I),
    ("song_id", _S),
    ("song_hotttnesss", _F),
    ("title", _S),
    ("track_7digitalid", _I),
    ("similar_artists", _AS),
    ("artist_terms", _AS),
    ("artist_terms_freq", _AF),
    ("artist_terms_weight", _AF),
    ("analysis_sample_rate", _F),
    ("audio_md5", _S),
    ("danceability", _F),
    ("duration", _F),
    ("end_of_fade_in", _F),
    ("energy", _F),
    ("key", _I),
    ("key_confidence", _F),
    ("loudness", _F),
    ("mode", _I),
    ("mode_confidence", _F),
    ("start_of_fade_out", _F),
    ("tempo", _F),
    ("time_signature", _I),
    ("time_signature_confidence", _F),
    ("track_id", _S),
    ("segments_start", _AF),
    ("segments_confidence", _AF),
    ("segments_pitches", _AAF),
    ("segments_timbre", _AAF),
    ("segments_loudness_max", _AF),
    ("segments_loudness_max_time", _AF),
    ("segments_loudness_start", _AF),
    ("sections_start", _AF),
    ("sections_confidence", _AF),
    ("beats_start", _AF),
    ("beats_confidence", _AF),
    ("bars_start", _AF),
    ("bars_confidence", _AF),
    ("tatums_start", _AF),
    ("tatums_confidence", _AF),
    ("artist_mbtags", _AS),
    ("artist_mbtags_count", _AI),
    ("year", _I),
]

SONGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONGS_FIELDS])
SONGS_COLUMNS = [n for n, _ in SONGS_FIELDS]

# Where each songs-table column lives inside a song file: scalar fields sit in the
# one-row compound dataset "<group>/songs", array fields in their own dataset.
SCALAR_GROUPS = {
    "metadata": [
        "artist_familiarity", "artist_hotttnesss", "artist_id", "artist_mbid",
        "artist_playmeid", "artist_7digitalid", "artist_latitude", "artist_longitude",
        "artist_location", "artist_name", "release", "release_7digitalid", "song_id",
        "song_hotttnesss", "title", "track_7digitalid",
    ],
    "analysis": [
        "analysis_sample_rate", "audio_md5", "danceability", "duration", "end_of_fade_in",
        "energy", "key", "key_confidence", "loudness", "mode", "mode_confidence",
        "start_of_fade_out", "tempo", "time_signature", "time_signature_confidence",
        "track_id",
    ],
    "musicbrainz": ["year"],
}
ARRAY_GROUPS = {
    "metadata": ["similar_artists", "artist_terms", "artist_terms_freq", "artist_terms_weight"],
    "analysis": [
        "segments_start", "segments_confidence", "segments_pitches", "segments_timbre",
        "segments_loudness_max", "segments_loudness_max_time", "segments_loudness_start",
        "sections_start", "sections_confidence", "beats_start", "beats_confidence",
        "bars_start", "bars_confidence", "tatums_start", "tatums_confidence",
    ],
    "musicbrainz": ["artist_mbtags", "artist_mbtags_count"],
}

# Column roles used by featurization.
KEY = "filename"
TERMS = "artist_terms"
SCALARS = [
    "artist_familiarity", "artist_hotttnesss", "end_of_fade_in", "start_of_fade_out",
    "key", "key_confidence", "duration", "loudness", "tempo", "mode", "mode_confidence",
    "time_signature", "time_signature_confidence", "year",
]
SERIES = [
    "segments_start", "segments_loudness_max", "segments_loudness_max_time",
    "segments_loudness_start", "sections_start", "beats_start", "bars_start", "tatums_start",
]
MATRICES = ["segments_timbre", "segments_pitches"]
MATRIX_WIDTH = 12

# The 26 songs-table columns that featurization reads, in selection order.
FEATURE_SOURCE_COLUMNS = [KEY, TERMS, *SCALARS, *SERIES, "segments_pitches", "segments_timbre"]


def matrix_mean_columns(matrix: str, width: int = MATRIX_WIDTH) -> list[str]:
    return [f"{matrix}_mean_{j}" for j in range(width)]


TIMBRE_MEANS = matrix_mean_columns("segments_timbre")
PITCH_MEANS = matrix_mean_columns("segments_pitches")
SERIES_MEANS = [f"{s}_mean" for s in SERIES]
SERIES_STDS = [f"{s}_std" for s in SERIES]
SUMMARY_COLUMNS = [*TIMBRE_MEANS, *PITCH_MEANS, *SERIES_MEANS, *SERIES_STDS]

# The 56 columns of a feature row, in table order.
FEATURE_COLUMNS = [KEY, TERMS, *SCALARS, *SUMMARY_COLUMNS]
SPLIT_SET = "split_set"
TRAIN_SET = "trainSet"
TEST_SET = "testSet"

# Columns that stay out of the model vector.
IGNORED_INPUTS = [
    KEY, TERMS, "end_of_fade_in", "start_of_fade_out", "key_confidence",
    "mode_confidence", "time_signature_confidence",
]
MODEL_INPUTS = [c for c in FEATURE_COLUMNS if c not in IGNORED_INPUTS]
assert len(MODEL_INPUTS) == 49

_INT_SCALARS = {"key", "mode", "time_signature", "year"}

# Feature table as read back from its stored form: floats widen to double.
FEATURE_SCHEMA = T.StructType(
    [T.StructField(KEY, _S), T.StructField(TERMS, _S)]
    + [T.StructField(c, _I if c in _INT_SCALARS else T.DoubleType()) for c in SCALARS]
    + [T.StructField(c, T.DoubleType()) for c in SUMMARY_COLUMNS]
)
FEATURE_ROW_SCHEMA = T.StructType(FEATURE_SCHEMA.fields + [T.StructField(SPLIT_SET, _S)])

# Word lists built from these text columns.
TEXT_COLUMNS = ["artist_id", "artist_name", "title"]
