"""Host entities: the machines that write logs, with their latest machine facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import json_text_object
from accesslake.operators.entities import assign_ids


def latest_reports(host_reports: DataFrame) -> DataFrame:
    """One report per host: the latest by reported_at, ties to the smallest release.

    Exact repeats collapse first. The window is partitioned by host, so each
    host's handful of reports is ranked on its own."""
    w = Window.partitionBy("host").orderBy(F.col("reported_at").desc(), F.col("release").asc())
    return (
        host_reports.dropDuplicates()
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def host_detail(df: DataFrame) -> "F.Column":
    """Detail JSON of a host: its five machine facts (NULL stays JSON null)."""
    return json_text_object({k: F.col(k) for k in M.HOST_DETAIL_FIELDS})


def upsert_hosts(host_reports: DataFrame, entities: DataFrame, base_id: int) -> DataFrame:
    """Host entities after applying the latest reports.

    One row per reported host: id (the existing host entity's, else a new one
    above ``base_id``), host, the five facts, detail and is_new.
    """
    latest = latest_reports(host_reports)
    known = entities.where(F.col("type") == M.HOST_TYPE).select(F.col("value").alias("host"), "id")
    joined = latest.join(known, "host", "left")
    fresh = joined.where(F.col("id").isNull()).select(F.lit(M.HOST_TYPE).alias("type"), F.col("host").alias("value"))
    fresh_ids = assign_ids(fresh, base_id, order=("value",)).select(F.col("value").alias("host"), F.col("id").alias("_new_id"))
    out = joined.join(fresh_ids, "host", "left")
    return out.select(
        F.coalesce("id", "_new_id").alias("id"),
        "host",
        *M.HOST_DETAIL_FIELDS,
        F.col("id").isNull().alias("is_new"),
    ).withColumn("detail", host_detail(out))
