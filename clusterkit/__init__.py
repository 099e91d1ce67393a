"""Distributed feature engineering and cluster analysis for songs with ragged arrays.

Subpackages:

- ``sources``: song-file scanning and decoding, JSON, CSV and Parquet readers and writers.
- ``functions``: row-local column expressions (array summaries, tokens, hash splits).
- ``operators``: DataFrame operators (cleaning, featurization, scaling, k-means,
  silhouette, PCA, term reports, profiling, text embeddings).
- ``plans``: the end-to-end batch jobs (extract, featurize, find k, analyze).
- ``streaming``: incremental versions of extraction, featurization and assignment.
- ``queries``: named queries that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
