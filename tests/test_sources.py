"""Song-file decoding and file-format round trips on small built inputs.

All song payloads here are made up for the tests: archives of NumPy arrays laid out
like real song files, plus deliberately broken ones.
"""

import datetime as dt
import io
import math
import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterkit.schema import ARRAY_GROUPS, SCALAR_GROUPS, SONGS_COLUMNS, SONGS_FIELDS
from clusterkit.sources.formats import (
    read_feature_split, read_report, read_songs_json, write_feature_splits, write_report,
    write_songs_json,
)
from clusterkit.sources.songfile import decode_song, decode_song_files, SongFileError
from clusterkit.sources.tables import SONG_FILES_SCHEMA

_TYPES = dict(SONGS_FIELDS)


def _scalar_dtype(name):
    kind = type(_TYPES[name]).__name__
    return {"StringType": "S64", "FloatType": "<f8", "IntegerType": "<i4"}[kind]


def make_song(seed=1, rows=1, title=b"Made Up Title", drop=None, segments=5, bars=0,
              replace=()):
    """A made-up song file: an archive of .npy arrays named by dataset path.

    ``replace`` maps dataset paths to other arrays to store there."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as z:
        def put(path, arr):
            if path == drop:
                return
            arr = dict(replace).get(path, arr)
            b = io.BytesIO()
            np.save(b, arr, allow_pickle=False)
            z.writestr(path + ".npy", b.getvalue())

        for group, fields in SCALAR_GROUPS.items():
            dtype = [(f, _scalar_dtype(f)) for f in fields]
            values = []
            for i, f in enumerate(fields):
                kind = _scalar_dtype(f)
                if f == "title":
                    values.append(title)
                elif kind == "S64":
                    values.append(f"{f}-{seed}".encode())
                elif f == "artist_latitude":
                    values.append(float("nan"))
                else:
                    values.append(seed * 100 + i + (0.25 if kind == "<f8" else 0))
            put(f"{group}/songs", np.array([tuple(values)] * rows, dtype=dtype))
        for group, fields in ARRAY_GROUPS.items():
            for f in fields:
                el = _TYPES[f].elementType
                kind = type(el).__name__
                if kind == "ArrayType":
                    arr = np.arange(segments * 12, dtype=np.float32).reshape(segments, 12) + seed
                elif kind == "StringType":
                    arr = np.array([f"{f}-a".encode(), f"{f}-b".encode()], dtype="S32")
                elif kind == "IntegerType":
                    arr = np.array([seed, seed + 1], dtype=np.int32)
                elif f in ("bars_start", "bars_confidence"):
                    arr = np.arange(bars, dtype=np.float32) + seed
                else:
                    arr = (np.arange(segments, dtype=np.float32) + seed) / 4
                put(f"{group}/{f}", arr)
    return buf.getvalue()


def test_decode_valid_song():
    values = decode_song(make_song(3))
    assert values["title"] == "Made Up Title"
    assert values["artist_id"] == "artist_id-3"
    assert math.isnan(values["artist_latitude"])
    assert values["segments_timbre"].shape == (5, 12)
    assert len(values["bars_start"]) == 0


@pytest.mark.parametrize("payload, reason", [
    (b"", "empty"),
    (make_song()[:500], "unreadable"),
    (b"not an archive at all", "unreadable"),
    (make_song(drop="analysis/segments_timbre"), "missing_field"),
    (make_song(drop="musicbrainz/songs"), "missing_field"),
    (make_song(rows=2), "multiple_songs"),
    (make_song(title=b"bad \xff text"), "unreadable"),
])
def test_decode_failures(payload, reason):
    with pytest.raises(SongFileError) as err:
        decode_song(payload)
    assert err.value.reason == reason


@pytest.mark.parametrize("path, stored", [
    ("analysis/segments_start", np.array([b"not", b"numbers"])),
    ("analysis/segments_start", np.array(1.5)),
    ("metadata/artist_terms", np.array(["wide", "text"])),
    ("analysis/segments_timbre", np.arange(6.0)),
])
def test_wrongly_typed_array_quarantines_only_its_file(spark, path, stored):
    content = [make_song(1), make_song(2, replace={path: stored}), make_song(3)]
    files = spark.createDataFrame([(f"file:/made/up/{i}.h5", c) for i, c in enumerate(content)],
                                  "path string, content binary")
    for columns in (SONGS_COLUMNS, ["filename", "title"]):
        got = {r["path"][-4]: r["reason"] for r in decode_song_files(files, columns).collect()}
        assert got == {"0": None, "1": "unreadable", "2": None}


def test_decode_song_files_dataframe(spark):
    t = dt.datetime(2011, 5, 1, tzinfo=dt.timezone.utc)
    files = [
        ("file:/c/A/B/TRAAA.h5", t, 0, make_song(1)),
        ("file:/c/copy 2/TRAAA.h5", t, 0, make_song(1)),
        ("file:/c/A/B/TRBBB copy.h5", t, 0, make_song(2, title=" Ünïcödé  ".encode())),
        ("file:/c/A/B/TRCCC.h5", t, 0, b""),
        ("file:/c/A/B/TRDDD.h5", t, 0, make_song(4, rows=2)),
        ("file:/c/A/B/notes.txt", t, 0, b"hello"),
    ]
    df = spark.createDataFrame(files, SONG_FILES_SCHEMA)
    decoded = decode_song_files(df)
    assert decoded.columns == ["path", "reason", *SONGS_COLUMNS]
    rows = {r["path"]: r for r in decoded.collect()}
    assert set(rows) == {f[0] for f in files if f[0].endswith(".h5")}
    assert rows["file:/c/A/B/TRCCC.h5"]["reason"] == "empty"
    assert rows["file:/c/A/B/TRDDD.h5"]["reason"] == "multiple_songs"
    good = rows["file:/c/A/B/TRBBB copy.h5"]
    assert good["reason"] is None and good["filename"] == "TRBBB copy.h5"
    assert good["title"] == " Ünïcödé  "
    assert good["bars_start"] == [] and len(good["segments_pitches"]) == 5
    assert all(len(r) == 12 for r in good["segments_pitches"])
    assert rows["file:/c/copy 2/TRAAA.h5"]["filename"] == "TRAAA.h5"
    full = {c: good[c] for c in SONGS_COLUMNS if c not in ("filename",)}
    projected = decode_song_files(df, ["filename", "title", "year"]).where(
        F.col("reason").isNull()).collect()
    assert len(projected) == 3
    assert {r["title"] for r in projected} >= {full["title"]}


def test_songs_json_round_trip(spark, tmp_path):
    # Made-up song rows with NaN, NULL, empty arrays and padded non-ASCII text.
    rows = [("TR1.h5", float("nan"), None, [], "  Çà va  "),
            ("TR2.h5", 0.1, 3.5, ["x"], "")]
    schema = "filename string, artist_familiarity float, artist_hotttnesss float, " \
             "artist_terms array<string>, title string"
    df = spark.createDataFrame(rows, schema)
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in SONGS_FIELDS])
    out = str(tmp_path / "songs")
    write_songs_json(full, out)
    assert any(n.endswith(".json.gz") for n in os.listdir(out))
    back = {r["filename"]: r for r in read_songs_json(spark, out).collect()}
    assert math.isnan(back["TR1.h5"]["artist_familiarity"])
    assert back["TR1.h5"]["artist_hotttnesss"] is None
    assert back["TR1.h5"]["artist_terms"] == [] and back["TR1.h5"]["title"] == "  Çà va  "
    assert back["TR2.h5"]["artist_familiarity"] == np.float32(0.1)


def test_malformed_json_line_is_all_null(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.json").write_text('{"filename": "TR1.h5", "year": 1999}\n{"filename": \n')
    rows = read_songs_json(spark, str(folder)).collect()
    assert len(rows) == 2
    assert sum(1 for r in rows if all(v is None for v in r)) == 1


def test_feature_csv_round_trip(spark, tmp_path, sf001):
    from clusterkit.sources.tables import feature_rows

    src = feature_rows(spark, sf001).limit(50)
    src = spark.createDataFrame(src.collect(), src.schema)
    odd = (src.limit(1).withColumn("artist_terms", F.lit(" a, b "))
           .withColumn("start_of_fade_out", F.lit(float("inf")))
           .withColumn("tempo", F.lit(0.1)).withColumn("split_set", F.lit("trainSet")))
    rows = src.unionByName(odd)
    out = str(tmp_path / "features")
    write_feature_splits(rows, out)
    back = read_feature_split(spark, out, "trainSet")
    want = rows.where(F.col("split_set") == "trainSet").drop("split_set")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    assert back.where(F.col("artist_terms") == " a, b ").first()["start_of_fade_out"] == \
        float("inf")


def test_merge_keeps_latest_copy_in_any_order(spark):
    from clusterkit.plans.extract import merge_songs

    early = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
    files = [
        ("file:/c/A/TRAAA.h5", early, 0, make_song(1)),
        ("file:/c/copy 2/TRAAA.h5", late, 0, make_song(2)),
        ("file:/c/B/TRBBB.h5", early, 0, make_song(3)),
        ("file:/c/copy 3/TRBBB.h5", early, 0, make_song(4)),
        ("file:/c/C/TRCCC.h5", late, 0, b""),
    ]
    df = spark.createDataFrame(files, SONG_FILES_SCHEMA)
    decoded = decode_song_files(df, SONGS_COLUMNS, carry=["modification_time"]) \
        .where(F.col("reason").isNull()).drop("reason")
    one = decoded.where(F.col("path").contains("copy"))
    other = decoded.where(~F.col("path").contains("copy"))
    results = []
    for first, second in ((one, other), (other, one)):
        merged = merge_songs(merge_songs(None, first), second)
        results.append({r["filename"]: r["artist_id"] for r in merged.collect()})
    again = merge_songs(merge_songs(None, decoded), decoded)
    results.append({r["filename"]: r["artist_id"] for r in again.collect()})
    assert results[0] == results[1] == results[2] == {
        "TRAAA.h5": "artist_id-2", "TRBBB.h5": "artist_id-4"}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_round_trips_every_field(spark, data_root, folder):
    from clusterkit.sources.tables import song_files

    files = song_files(spark, os.path.join(data_root, folder))
    decoded = {r["path"]: r for r in decode_song_files(files).collect()}
    checked = 0
    for f in files.collect():
        if not f["path"].endswith(".h5"):
            assert f["path"] not in decoded
            continue
        row = decoded[f["path"]]
        if row["reason"] is not None:
            continue
        archive = zipfile.ZipFile(io.BytesIO(f["content"]))
        arrays = {n[:-4]: np.load(io.BytesIO(archive.read(n))) for n in archive.namelist()}
        assert row["filename"] == f["path"].rsplit("/", 1)[-1]
        for group, fields in SCALAR_GROUPS.items():
            src = arrays[f"{group}/songs"][0]
            for name in fields:
                value = src[name]
                want = value.decode("utf-8") if isinstance(value, bytes) else (
                    float(np.float32(value)) if value.dtype.kind == "f" else int(value))
                assert _same(row[name], want), (f["path"], name)
        for group, fields in ARRAY_GROUPS.items():
            for name in fields:
                data = arrays[f"{group}/{name}"]
                if data.dtype.kind == "S":
                    want = [v.decode("utf-8") for v in data]
                elif data.dtype.kind == "f":
                    want = data.astype(np.float32).astype(float).tolist()
                else:
                    want = data.astype(int).tolist()
                assert _same(row[name], want), (f["path"], name)
        checked += 1
    assert checked > 0


def test_projected_decode_equals_full_decode_projected(spark, sf001):
    from clusterkit.queries import ingest as qi
    from clusterkit.schema import FEATURE_SOURCE_COLUMNS

    full = qi.decode_song_files_query(spark, sf001).select(*FEATURE_SOURCE_COLUMNS).collect()
    part = qi.extract_feature_fields(spark, sf001).collect()
    assert sorted(map(repr, full)) == sorted(map(repr, part))


def test_feature_parquet_prunes_to_one_split(spark, sf001, tmp_path):
    from clusterkit.sources.formats import read_feature_parquet, write_feature_parquet
    from clusterkit.sources.tables import feature_rows

    out = str(tmp_path / "features")
    rows = feature_rows(spark, sf001)
    write_feature_parquet(rows, out)
    folders = sorted(d for d in os.listdir(out) if not d.startswith((".", "_")))
    assert folders == ["split_set=testSet", "split_set=trainSet"]
    train = read_feature_parquet(spark, out).where(F.col("split_set") == "trainSet")
    plan = train._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split_set" in plan and "= trainSet)" in plan
    assert train.count() == rows.where(F.col("split_set") == "trainSet").count()


def test_conform_binds_by_name_not_position(spark):
    from pyspark.sql import types as T

    from clusterkit.sources.tables import conform

    target = T.StructType([T.StructField("a", T.IntegerType()),
                           T.StructField("b", T.FloatType()),
                           T.StructField("c", T.StringType())])
    df = spark.createDataFrame([("x", 2.5, 7, "extra")], "c string, b double, a long, d string")
    out = conform(df, target)
    assert out.schema == target
    assert tuple(out.first()) == (7, 2.5, "x")
    with pytest.raises(ValueError):
        conform(df.drop("a"), target)


@pytest.mark.parametrize("payload", [
    make_song(3), make_song(3, rows=2), make_song(3)[:-40],
    make_song(3).replace(b"\x93NUMPY", b"\x93NUMPX"),
    make_song(3, replace={"analysis/bars_start": np.array([b"text"])}.items()),
    make_song(3, replace={"analysis/bars_start": np.zeros((2, 2))}.items()),
])
def test_few_columns_accept_the_same_files(payload):
    def outcome(columns):
        try:
            return decode_song(payload, columns)["title"]
        except SongFileError as exc:
            return exc.reason
    assert outcome(["title"]) == outcome(SONGS_COLUMNS[1:])


def test_damaged_values_of_unread_arrays_are_noticed():
    """A bit is flipped on purpose in an array that is not asked for."""
    marked = np.full(9, 1234.5)
    payload = make_song(3, replace={"analysis/bars_start": marked}.items())
    at = payload.index(marked.tobytes())
    broken = payload[:at] + bytes([payload[at] ^ 1]) + payload[at + 1:]
    with pytest.raises(SongFileError, match="unreadable"):
        decode_song(broken, ["title"])


def test_text_like_the_null_marker_survives_csv(spark, tmp_path):
    texts = ["\\N", "=\\N", "==\\N", "N", "=", None, "", "\\\\N"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, i int")
    write_report(rows, str(tmp_path / "r"), ["i"])
    back = read_report(spark, str(tmp_path / "r"), "text string, i int").orderBy("i").collect()
    assert [r["text"] for r in back] == texts
    write_feature_splits(rows.selectExpr("text AS filename", "i AS year", "'trainSet' AS split_set"),
                         str(tmp_path / "f"))
    split = read_feature_split(spark, str(tmp_path / "f"), schema=None).orderBy("year").collect()
    assert [r["filename"] for r in split] == texts
