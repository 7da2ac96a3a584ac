"""Lines the store cannot take: distinct texts with where they were seen.

A rejected text is kept once per kind (unparsable or uninsertable), however
often it arrives; the aggregates here count its deliveries and keep the first
and last sighting. Partial aggregation runs map-side, so a junk line repeated
across a third of all rows still shuffles one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.operators.classify import where_once


def _sightings(classified: DataFrame) -> list:
    first = F.min(F.struct("received_at", "line_no", "host"))
    last = F.max(F.struct("received_at", "line_no", "host"))
    return [
        F.count(F.lit(1)).alias("occurrences"),
        first["host"].alias("first_host"),
        first["received_at"].alias("first_received_at"),
        last["host"].alias("last_host"),
        last["received_at"].alias("last_received_at"),
    ]


def unparsable_lines(classified: DataFrame) -> DataFrame:
    """One row per distinct unparsable text of ``classified`` (one row per delivery)."""
    return (
        where_once(classified, F.col("outcome") == M.OUT_UNPARSABLE)
        .groupBy("line")
        .agg(*_sightings(classified))
    )


def uninsertable_lines(classified: DataFrame) -> DataFrame:
    """One row per distinct text that parses but cannot be stored, with its reject code."""
    return (
        where_once(classified, F.col("outcome") == M.OUT_UNINSERTABLE)
        .groupBy("line")
        .agg(F.first("error").alias("error"), *_sightings(classified))
    )
