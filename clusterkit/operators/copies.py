"""Files that hold the same song under different names.

Two rows hold the same song if they share a filename or an identifier, and copies of copies are
copies too. Only identifiers that several files share become links, so files without copies,
most of a corpus, take no part in the search for connected files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterkit.operators.components import component_roots
from clusterkit.schema import KEY

SONG_IDS = ("track_id", "song_id", "audio_md5")


def song_copies(songs: DataFrame, ids: tuple[str, ...] = SONG_IDS, key: str = KEY) -> DataFrame:
    """``key``, ``song`` and ``n_files`` of each distinct file.

    ``song`` is the smallest name among all copies of the file, itself included, and ``n_files`` how
    many files have it. NULL and empty identifiers link nothing, identifiers are compared within
    their own column only, and rows without a name are left out.
    """
    named = songs.where(F.col(key).isNotNull())
    marks = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(c).alias("value")) for i, c in enumerate(ids)))
    marked = (named.select(F.col(key).alias("file"), F.explode(marks).alias("m")).select("file", "m.*")
              .where("value is not null and value != ''"))
    # Partial aggregation leaves one row per identifier and task, however many files hold it.
    shared = (marked.groupBy("kind", "value").agg(F.min("file").alias("first"), F.max("file").alias("last"))
              .where("first < last").drop("last"))
    links = marked.join(shared, ["kind", "value"]).where("file != first").select("file", "first")
    roots = component_roots(links)
    files = named.select(F.col(key).alias("node")).distinct()
    songs_of = files.join(roots, "node", "left").withColumn("song", F.coalesce("root", "node"))
    sizes = songs_of.groupBy("song").agg(F.count(F.lit(1)).alias("n_files"))
    return songs_of.join(sizes, "song").select(F.col("node").alias(key), "song", "n_files")
