"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy: Catalyst pushes filters and column selections of the queries built on top
down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
