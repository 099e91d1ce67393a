"""Incremental extraction: late, older files are kept and restarts repeat nothing.

The song files are made up for the test (see test_sources.make_song).
"""

import os
import time

import pytest
from pyspark.sql import functions as F

from clusterkit.plans.extract import extract_job
from clusterkit.sources.formats import read_songs_json
from clusterkit.streaming import extract as stream_extract
from clusterkit.streaming.extract import (
    read_extracted, read_quarantine, run_extraction, song_file_stream, sweep_hidden_files,
)
from test_sources import make_song


def _drop(folder, name, payload, year):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(payload)
    ts = time.mktime((year, 6, 1, 0, 0, 0, 0, 0, -1))
    os.utime(path, (ts, ts))


def test_late_older_files_are_extracted_once(spark, tmp_path):
    corpus, out, ck = str(tmp_path / "corpus"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(corpus)
    _drop(corpus, "A/TRNEW.h5", make_song(1), 2012)
    _drop(corpus, "A/notes.txt", b"not a song", 2012)
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    _drop(corpus, "B/TROLD.h5", make_song(2), 2009)
    _drop(corpus, "B/TRBAD.h5", b"", 2009)
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    names = sorted(r["filename"] for r in read_extracted(spark, out).collect())
    assert names == ["TRNEW.h5", "TROLD.h5"]
    bad = read_quarantine(spark, out).collect()
    assert [(os.path.basename(r["path"]), r["reason"]) for r in bad] == [("TRBAD.h5", "empty")]


def test_stopped_run_resumes_without_repeats(spark, tmp_path):
    corpus, out, ck = str(tmp_path / "corpus"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(corpus)
    for i in range(6):
        _drop(corpus, f"C/TR{i}.h5", make_song(i + 1), 2010 + i % 3)
    finished = run_extraction(song_file_stream(spark, corpus, 2), out, ck, max_batches=1)
    assert not finished
    partial = read_extracted(spark, out).count()
    assert 0 < partial < 6
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    rows = read_extracted(spark, out).groupBy("filename").count().collect()
    assert sorted(r["filename"] for r in rows) == [f"TR{i}.h5" for i in range(6)]
    assert all(r["count"] == 1 for r in rows)
    assert read_extracted(spark, out).where(F.col("title").isNull()).count() == 0


def test_looking_up_files_takes_fewer_tasks_than_files(spark, tmp_path, monkeypatch):
    corpus, out, ck = str(tmp_path / "corpus"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(100):
        _drop(corpus, f"A/TR{i}.h5", b"no archive", 2010)
    queries, start = [], stream_extract.start_extraction
    monkeypatch.setattr(stream_extract, "start_extraction",
                        lambda *args: queries.append(start(*args)) or queries[-1])
    before = spark.conf.get(stream_extract.LISTING_TASKS)
    assert run_extraction(song_file_stream(spark, corpus), out, ck)
    assert spark.conf.get(stream_extract.LISTING_TASKS) == before
    assert read_quarantine(spark, out).count() == 100
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(queries[0].runId))]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) < 100


def test_small_files_are_decoded_many_to_a_task(spark, tmp_path):
    """The song files are made up and cannot be decoded."""
    corpus, out, ck = str(tmp_path / "corpus"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(100):
        _drop(corpus, f"A/TR{i}.h5", b"no archive", 2010)
    most, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {name: spark.conf.get(name) for name in (most, cost)}
    spark.conf.set(most, "16m")
    try:
        assert run_extraction(song_file_stream(spark, corpus), out, ck)
    finally:
        spark.conf.set(most, before[most])
    assert spark.conf.get(cost) == before[cost]
    assert read_quarantine(spark, out).count() == 100
    parts = list((tmp_path / "out/quarantine/batch_id=0").glob("part-*"))
    assert len(parts) <= spark.sparkContext.defaultParallelism + 1


def test_empty_file_arriving_alone_is_quarantined_once(spark, tmp_path):
    corpus, out, ck = str(tmp_path / "corpus"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(corpus)
    _drop(corpus, "A/TRONE.h5", make_song(1), 2011)
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    _drop(corpus, "B/TRNOTHING.h5", b"", 2010)
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    assert run_extraction(song_file_stream(spark, corpus, 2), out, ck, corpus=corpus)
    bad = read_quarantine(spark, out).collect()
    assert [(os.path.basename(r["path"]), r["reason"]) for r in bad] == [
        ("TRNOTHING.h5", "empty")]
    assert [r["filename"] for r in read_extracted(spark, out).collect()] == ["TRONE.h5"]


def test_hidden_names_are_extracted_alike_by_all_runs(spark, tmp_path):
    """Good, broken and empty made-up files, some with names that Spark's file sources skip."""
    corpus, out, ck = str(tmp_path / "corpus dir"), str(tmp_path / "out"), str(tmp_path / "ck")
    names = ["a.h5", "._b.h5", "_c.h5", "_x/d.h5", "_k=1/e.h5", "y/.z/f g%20.h5"]
    for i, name in enumerate(names):
        _drop(corpus, name, make_song(i + 1), 2010)
        _drop(corpus, name.replace(".h5", "-bad.h5"), b"no archive", 2010)
        _drop(corpus, name.replace(".h5", "-empty.h5"), b"", 2010)
    _drop(corpus, "_x/notes.txt", b"no song", 2010)
    bad = sorted((os.path.join(corpus, n.replace(".h5", f"-{kind}.h5")), reason) for n in names
                 for kind, reason in (("bad", "unreadable"), ("empty", "empty")))
    songs = sorted(os.path.basename(n) for n in names)

    extract_job(spark, corpus, str(tmp_path / "batch"))
    batch = read_songs_json(spark, str(tmp_path / "batch"))
    quarantine = spark.read.parquet(str(tmp_path / "batch_quarantine"))
    assert sorted(r["filename"] for r in batch.collect()) == songs
    assert sorted((r["path"].removeprefix("file:"), r["reason"]) for r in quarantine.collect()) == bad

    for _ in range(2):
        assert run_extraction(song_file_stream(spark, corpus, 20), out, ck, corpus=corpus)
    streamed = read_extracted(spark, out)
    assert sorted(r["filename"] for r in streamed.collect()) == songs
    assert streamed.exceptAll(batch).count() == 0
    assert sorted((r["path"].removeprefix("file:"), r["reason"])
                  for r in read_quarantine(spark, out).collect()) == bad


def test_stopped_sweep_is_finished_from_its_list(spark, tmp_path, monkeypatch):
    corpus, out = str(tmp_path / "corpus"), str(tmp_path / "out")
    _drop(corpus, "_a.h5", make_song(1), 2010)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(stream_extract, "_publish_files", stop)
        sweep_hidden_files(spark, corpus, out)
    _drop(corpus, "_b.h5", make_song(2), 2010)
    for _ in range(2):
        sweep_hidden_files(spark, corpus, out)
    assert sorted(r["filename"] for r in read_extracted(spark, out).collect()) == ["_a.h5", "_b.h5"]
