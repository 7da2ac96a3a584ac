"""Spool files written by the park step, read back as one row per file.

A parked file lives at ``<folder>/.../<host>/<name>``, where characters of the host
that a folder name cannot hold are written as ``%XX``; it is read whole
(``wholetext``), giving the same shape as a table of spool files:
spool_path (``<host>/<name>``), host, parked_at (file time) and body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _decoded(name: Column) -> Column:
    """``name`` with ``%XX`` replaced; a plus sign stays one."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _spool_rows(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    # once for the path as an address, once for the folder's name
    host = _decoded(_decoded(F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)))
    name = F.regexp_extract(path, r"/([^/]+)$", 1)
    return df.select(
        F.concat(host, F.lit("/"), name).alias("spool_path"),
        host.alias("host"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("parked_at"),
        F.regexp_replace(F.col("value"), r"\n$", "").alias("body"),
    )


def read_spool_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The spool files that lie in ``folder`` now."""
    return _spool_rows(spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True))


def stream_spool_folder(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """Spool files as they appear in ``folder``, each once, at most ``max_files`` in a micro-batch."""
    files = spark.readStream.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files)
    return _spool_rows(files.text(folder, wholetext=True))
