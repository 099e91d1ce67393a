"""Sources and sinks: song-file scans and decoding, table readers, JSON, CSV and
Parquet round trips, and single-file reports."""
