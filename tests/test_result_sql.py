"""Each query with result SQL returns exactly the rows DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from clusterkit.queries import features as qf
from clusterkit.queries import ingest as qi
from clusterkit.queries import jobs as qj
from clusterkit.queries import models as qm
from clusterkit.queries import quality as qq
from clusterkit.queries import text as qt
from clusterkit.queries.result_sql import RESULT_SQL

QUERIES = {
    "file_basename": qi.file_basename,
    "scan_song_files": qi.scan_song_files,
    "conform_songs_schema": qf.conform_songs_schema,
    "select_feature_columns": qf.select_feature_columns,
    "filter_nonzero_hotness": qf.filter_nonzero_hotness,
    "drop_incomplete_rows": qf.drop_incomplete_rows,
    "pick_second_term": qf.pick_second_term,
    "series_means": qf.series_means,
    "series_stds": qf.series_stds,
    "matrix_column_means": qf.matrix_column_means,
    "explode_timbre_segments": qf.explode_timbre_segments,
    "pooled_matrix_means": qf.pooled_matrix_means,
    "preview_first_song": qf.preview_first_song,
    "drop_raw_arrays": qf.drop_raw_arrays,
    "join_feature_blocks": qf.join_feature_blocks,
    "featurize_songs": qf.featurize_songs,
    "count_clean_songs": qf.count_clean_songs,
    "split_train_test": qf.split_train_test,
    "dedupe_songs": qq.dedupe_songs,
    "duplicate_filenames": qq.duplicate_filenames,
    "term_song_counts": qm.term_song_counts,
    "select_model_inputs": qm.select_model_inputs_query,
    "assemble_features": qm.assemble_features,
    "fit_feature_ranges": qm.fit_feature_ranges,
    "minmax_scale_features": qm.minmax_scale_features,
    "write_feature_splits": qj.write_feature_splits_query,
    "write_feature_parquet": qj.write_feature_parquet_query,
    "write_songs_json": qj.write_songs_json_query,
    "column_quality_profile": qq.column_quality_profile,
    "validate_song_rows": qq.validate_song_rows,
    "explain_lost_songs": qq.explain_lost_songs,
    "tokenize_text_fields": qt.tokenize_text_fields,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("tracks", "feature_rows", "song_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_result_sql(spark, tables, name, bag):
    folder, con = tables
    expected = con.execute(RESULT_SQL[name]).fetchall()
    df = QUERIES[name](spark, folder)
    actual = df.collect()
    assert len(df.columns) == len(con.execute(RESULT_SQL[name]).description)
    assert bag(actual) == bag(expected)
