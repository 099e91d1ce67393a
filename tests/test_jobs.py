"""The four batch jobs chained through their file outputs.

Song files here are made up for the test (see test_sources.make_song).
"""

import os

from pyspark.sql import functions as F

from clusterkit.__main__ import main
from clusterkit.schema import SONGS_COLUMNS
from clusterkit.sources.formats import read_feature_splits, read_report, read_songs_json
from clusterkit.sources.formats import write_feature_splits
from clusterkit.sources.tables import feature_rows
from test_sources import make_song


def test_extract_then_featurize(spark, tmp_path):
    corpus = tmp_path / "corpus"
    for i in range(12):
        folder = corpus / f"{'ABC'[i % 3]}" / f"{i}"
        folder.mkdir(parents=True)
        (folder / f"TRJOB{i:03d}.h5").write_bytes(make_song(i + 1, bars=3 if i < 9 else 0))
    (corpus / "A" / "TRJOBEMPTY.h5").write_bytes(b"")
    (corpus / "A" / "readme.txt").write_bytes(b"not a song")
    songs_out, features_out = str(tmp_path / "songs"), str(tmp_path / "features")
    main(["extract", str(corpus), songs_out])
    songs = read_songs_json(spark, songs_out)
    assert songs.columns == SONGS_COLUMNS
    assert songs.count() == 12
    quarantine = spark.read.parquet(songs_out + "_quarantine").collect()
    assert [(os.path.basename(r["path"]), r["reason"]) for r in quarantine] == [
        ("TRJOBEMPTY.h5", "empty")]
    main(["featurize", songs_out, features_out])
    assert sorted(os.listdir(features_out)) == ["testSet", "trainSet"]
    rows = read_feature_splits(spark, features_out)
    # Songs without bars have NULL bar statistics and are dropped as incomplete.
    assert rows.count() == 9
    assert rows.where(F.col("artist_terms") == "artist_terms-b").count() == 9


def test_find_k_and_analyze_from_feature_folder(spark, sf001, tmp_path):
    features = str(tmp_path / "features")
    write_feature_splits(feature_rows(spark, sf001), features)
    k_out, reports = str(tmp_path / "k_index"), str(tmp_path / "reports")
    main(["find-k", features, k_out])
    sweep = read_report(spark, k_out).collect()
    assert [r["k"] for r in sweep] == [3, 4, 5, 6, 7, 8, 9, 10, 15, 20, 30]
    assert len([n for n in os.listdir(k_out) if n.endswith(".csv")]) == 1
    main(["analyze", features, reports])
    assert sorted(os.listdir(reports)) == ["coordinates", "term_cluster", "test_silhouette",
                                           "top_terms"]
    coords = read_report(spark, f"{reports}/coordinates")
    n_train = feature_rows(spark, sf001).where(F.col("split_set") == "trainSet").count()
    assert coords.count() == n_train
    grid = read_report(spark, f"{reports}/top_terms").collect()
    assert [r["rank"] for r in grid] == [1, 2, 3, 4, 5, 6]
    silhouette = read_report(spark, f"{reports}/test_silhouette").first()["silhouette"]
    assert -1.0 <= silhouette <= 1.0


def test_reports_are_single_sorted_files(spark, sf001):
    from clusterkit.queries.jobs import write_reports

    listing = write_reports(spark, sf001).collect()
    assert sorted(r["report"] for r in listing) == ["coordinates", "term_cluster",
                                                    "test_silhouette", "top_terms"]
    for r in listing:
        folder = r["path"][len("file:"):] if r["path"].startswith("file:") else r["path"]
        parts = [n for n in os.listdir(folder) if n.endswith(".csv")]
        assert len(parts) == 1
        with open(os.path.join(folder, parts[0]), encoding="utf-8") as handle:
            lines = handle.read().splitlines()
        assert len(lines) == r["n_rows"] + 1
        if r["report"] == "top_terms":
            assert [int(line.split(",")[0]) for line in lines[1:]] == [1, 2, 3, 4, 5, 6]
