"""Decoding song files into songs-table rows.

A song file is an archive of NumPy arrays named by dataset path: one-row compound
arrays ``<group>/songs`` hold the scalar fields and sibling arrays hold the series,
matrices and lists. Decoding runs as one ``mapInArrow`` stage: each task turns its
files into Arrow columns built straight from the NumPy buffers, so no per-value
Python objects are created and no file ever leaves the task that read it.

A file that cannot be decoded yields a row with a reason instead of song values:
``empty`` (no bytes), ``unreadable`` (not a complete archive, or an array or text
that does not parse), ``missing_field`` (a dataset or scalar field is absent) or
``multiple_songs`` (a songs array holds more than one row). Reasons are checked in
that order.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.schema import ARRAY_GROUPS, SCALAR_GROUPS, SONGS_COLUMNS, SONGS_FIELDS
from clusterkit.sources.corpus import read_file

EMPTY = "empty"
UNREADABLE = "unreadable"
MISSING_FIELD = "missing_field"
MULTIPLE_SONGS = "multiple_songs"

SONG_FILE_SUFFIX = ".h5"

_FIELD_TYPES = dict(SONGS_FIELDS)
_SCALAR_SOURCE = {c: g for g, cols in SCALAR_GROUPS.items() for c in cols}
_ARRAY_SOURCE = {c: g for g, cols in ARRAY_GROUPS.items() for c in cols}
_TEXT_LISTS = {c for c in _ARRAY_SOURCE if _FIELD_TYPES[c] == T.ArrayType(T.StringType())}


class SongFileError(Exception):
    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def _decode_text(raw: bytes) -> str:
    try:
        return raw.decode("utf-8", errors="strict")
    except UnicodeDecodeError as exc:
        raise SongFileError(UNREADABLE, f"text is not UTF-8: {exc}") from exc


def _outline(member: io.BufferedIOBase) -> np.ndarray:
    """An array of the shape and type that a stored one declares, all of one value that takes
    no memory. The values are passed over in pieces, so a damaged or short array still fails."""
    version = np.lib.format.read_magic(member)
    read_header = (np.lib.format.read_array_header_1_0 if version == (1, 0)
                   else np.lib.format.read_array_header_2_0)
    shape, _, dtype = read_header(member)
    length = sum(map(len, iter(lambda: member.read(1 << 16), b"")))
    if dtype.hasobject or length < dtype.itemsize * math.prod(shape):
        raise ValueError("array is incomplete or holds objects")
    return np.broadcast_to(np.zeros((), dtype), shape)


def read_song_arrays(content: bytes | None, skipped: set[str] = frozenset()
                     ) -> dict[str, np.ndarray]:
    """Every array in a song file, by dataset path, after the archive checks. Of ``skipped``
    ones only shape and type are read."""
    if content is None or len(content) == 0:
        raise SongFileError(EMPTY)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        arrays = {}
        for name in archive.namelist():
            if not name.endswith(".npy"):
                continue
            with archive.open(name) as member:
                arrays[name[:-4]] = (_outline(member) if name[:-4] in skipped else
                                     np.load(io.BytesIO(member.read()), allow_pickle=False))
    except SongFileError:
        raise
    except Exception as exc:
        raise SongFileError(UNREADABLE, f"{type(exc).__name__}: {exc}") from exc
    return arrays


def decode_song(content: bytes | None, columns: list[str] = SONGS_COLUMNS[1:]) -> dict:
    """The requested songs-table values of one file (the key column excluded).

    Every dataset and field of the songs schema must be present and parse, even
    when only some columns are requested, so a projected decode accepts exactly the
    files a full decode accepts.
    """
    arrays = read_song_arrays(content, {
        f"{group}/{column}" for column, group in _ARRAY_SOURCE.items()
        if column not in columns and column not in _TEXT_LISTS})
    for group in SCALAR_GROUPS:
        if f"{group}/songs" not in arrays:
            raise SongFileError(MISSING_FIELD, f"{group}/songs")
    for column, group in _ARRAY_SOURCE.items():
        if f"{group}/{column}" not in arrays:
            raise SongFileError(MISSING_FIELD, f"{group}/{column}")
    for group, fields in SCALAR_GROUPS.items():
        names = arrays[f"{group}/songs"].dtype.names or ()
        for field in fields:
            if field not in names:
                raise SongFileError(MISSING_FIELD, f"{group}/songs.{field}")
    for group in SCALAR_GROUPS:
        rows = arrays[f"{group}/songs"]
        if rows.ndim != 1 or rows.shape[0] == 0:
            raise SongFileError(MISSING_FIELD, f"{group}/songs has no row")
        if rows.shape[0] > 1:
            raise SongFileError(MULTIPLE_SONGS, f"{group}/songs has {rows.shape[0]} rows")
    for column, group in _ARRAY_SOURCE.items():
        data = arrays[f"{group}/{column}"]
        _check_type(column, data)
        matrix = isinstance(_FIELD_TYPES[column].elementType, T.ArrayType)
        if data.ndim != 1 + matrix and (data.size or data.ndim != 1):
            raise SongFileError(UNREADABLE, f"{column} has {data.ndim} dimensions")
    for column, group in _SCALAR_SOURCE.items():
        _check_type(column, arrays[f"{group}/songs"][column])
    wanted = set(columns)
    for column, kind in SONGS_FIELDS[1:]:
        if column in wanted:
            continue
        # Text that is not requested must still be valid UTF-8 for the file to count.
        if isinstance(kind, T.StringType):
            _decode_text(bytes(arrays[f"{_SCALAR_SOURCE[column]}/songs"][0][column]))
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StringType):
            _array(column, arrays[f"{_ARRAY_SOURCE[column]}/{column}"])
    values = {}
    for column in columns:
        if column in _SCALAR_SOURCE:
            raw = arrays[f"{_SCALAR_SOURCE[column]}/songs"][0][column]
            values[column] = _scalar(column, raw)
        else:
            values[column] = _array(column, arrays[f"{_ARRAY_SOURCE[column]}/{column}"])
    return values


def _check_type(column: str, data) -> None:
    """Text must be stored as bytes and numbers as numbers; an empty list may be of any type."""
    kind = _FIELD_TYPES[column]
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if data.size and data.dtype.kind not in ("S" if isinstance(kind, T.StringType) else "biuf"):
        raise SongFileError(UNREADABLE, f"{column} has type {data.dtype}")


def _scalar(column: str, raw):
    kind = _FIELD_TYPES[column]
    if isinstance(kind, T.StringType):
        return _decode_text(bytes(raw))
    if isinstance(kind, T.FloatType):
        return np.float32(raw)
    return np.int32(raw)


def _array(column: str, data: np.ndarray):
    kind = _FIELD_TYPES[column]
    element = kind.elementType
    if isinstance(element, T.ArrayType):
        if data.size == 0:
            return np.zeros((0, 0), dtype=np.float32)
        if data.ndim != 2:
            raise SongFileError(UNREADABLE, f"{column} is not a matrix")
        return data.astype(np.float32, copy=False)
    if data.ndim > 1:
        raise SongFileError(UNREADABLE, f"{column} is not a list")
    if isinstance(element, T.StringType):
        return [_decode_text(bytes(v)) for v in data]
    if isinstance(element, T.FloatType):
        return data.astype(np.float32, copy=False)
    return data.astype(np.int32, copy=False)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.StringType):
        return pa.string()
    if isinstance(kind, T.FloatType):
        return pa.float32()
    if isinstance(kind, T.IntegerType):
        return pa.int32()
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    raise TypeError(kind)


def _list_column(values: list, kind: T.ArrayType) -> pa.Array:
    """One Arrow list column from per-file NumPy arrays (None for error rows)."""
    element = kind.elementType
    valid = np.array([v is not None for v in values], dtype=bool)
    if isinstance(element, T.ArrayType):
        # Matrices: outer offsets count rows per file, inner offsets values per row.
        outer = np.zeros(len(values) + 1, dtype=np.int32)
        widths, chunks = [], []
        for i, v in enumerate(values):
            n = 0 if v is None else v.shape[0]
            outer[i + 1] = outer[i] + n
            if n:
                widths.append(np.full(n, v.shape[1], dtype=np.int32))
                chunks.append(v.reshape(-1))
        inner = np.zeros(int(outer[-1]) + 1, dtype=np.int32)
        if widths:
            np.cumsum(np.concatenate(widths), out=inner[1:])
        flat = np.concatenate(chunks) if chunks else np.zeros(0, dtype=np.float32)
        rows = pa.ListArray.from_arrays(pa.array(inner), pa.array(flat, pa.float32()))
        return pa.ListArray.from_arrays(pa.array(outer), rows,
                                        mask=pa.array(~valid))
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    for i, v in enumerate(values):
        offsets[i + 1] = offsets[i] + (0 if v is None else len(v))
    if isinstance(element, T.StringType):
        flat = pa.array([s for v in values if v is not None for s in v], pa.string())
    else:
        dtype = np.float32 if isinstance(element, T.FloatType) else np.int32
        parts = [np.asarray(v, dtype=dtype) for v in values if v is not None and len(v)]
        flat = pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=dtype))
    return pa.ListArray.from_arrays(pa.array(offsets), flat, mask=pa.array(~valid))


def decoded_schema(columns: list[str] = SONGS_COLUMNS,
                   carry: list[T.StructField] = ()) -> T.StructType:
    """Decoder output: path, reason (NULL when decoded), carried columns, song columns."""
    return T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())]
        + list(carry) + [T.StructField(c, _FIELD_TYPES[c]) for c in columns])


def _values_column(column: str, rows: list) -> pa.Array:
    kind = _FIELD_TYPES[column]
    vals = [None if r is None else r[column] for r in rows]
    if isinstance(kind, T.ArrayType):
        return _list_column(vals, kind)
    return pa.array(vals, _arrow_type(kind))


# Files decoded per output batch, whatever the session's Arrow batch size, so the
# Python worker's memory stays bounded by a few hundred song files.
FILES_PER_BATCH = 128


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _decoder(columns: list[str], carry: list[str]):
    value_columns = [c for c in columns if c != "filename"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, FILES_PER_BATCH):
            paths = batch.column("path").to_pylist()
            contents = batch.column("content") if "content" in batch.schema.names else None
            reasons, rows = [], []
            for i in range(batch.num_rows):
                try:
                    content = read_file(paths[i]) if contents is None else contents[i].as_py()
                    rows.append(decode_song(content, value_columns))
                    reasons.append(None)
                except SongFileError as exc:
                    rows.append(None)
                    reasons.append(exc.reason)
            names = ["path", "reason", *carry]
            out = [pa.array(paths, pa.string()), pa.array(reasons, pa.string())]
            out += [batch.column(c) for c in carry]
            for c in columns:
                names.append(c)
                if c == "filename":
                    out.append(pa.array([None if r is None else p.rsplit("/", 1)[-1]
                                         for p, r in zip(paths, rows)], pa.string()))
                else:
                    out.append(_values_column(c, rows))
            yield pa.RecordBatch.from_arrays(out, names=names)

    return decode_batches


def song_file_rows(files: DataFrame) -> DataFrame:
    """Files whose name (text after the last '/') ends in '.h5', case-sensitive.

    A name ends in '.h5' exactly when its path does, and the path test is a plain
    suffix match that the Parquet and file-listing readers can push down.
    """
    return files.where(F.col("path").endswith(SONG_FILE_SUFFIX))


def decode_song_files(files: DataFrame, columns: list[str] = SONGS_COLUMNS,
                      carry: list[str] = ()) -> DataFrame:
    """Decode (path, content) rows into path, reason, ``carry`` and the song columns.

    Without a ``content`` column, each file is read from its path by the task that decodes it.
    Only ``.h5`` names are decoded. Rows with a NULL reason are songs; the others
    are files to quarantine, with their song columns NULL. ``carry`` names listing
    columns (such as modification_time) passed through unchanged.
    """
    content = [c for c in files.columns if c == "content"]
    rows = song_file_rows(files).select("path", *content, *carry)
    carried = [rows.schema[c] for c in carry]
    return rows.mapInArrow(_decoder(list(columns), list(carry)),
                           decoded_schema(list(columns), carried))


def decoded_songs(decoded: DataFrame, columns: list[str] = SONGS_COLUMNS) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*columns)


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")
