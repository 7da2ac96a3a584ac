"""Dictionary entries with their JSON detail read into columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import json_bigint, json_string, utc_timestamp


def bad_line_details(entities: DataFrame) -> DataFrame:
    """Stored rejected lines: host id, reject reason, when logged and last retried."""
    d = F.col("detail")
    return entities.where(F.col("type").isin(*M.BAD_LINE_TYPES)).select(
        "id",
        "type",
        F.col("value").alias("line"),
        json_bigint(d, "hostnameId").alias("hostname_id"),
        json_string(d, "error").alias("error"),
        utc_timestamp(json_string(d, "timestamp")).alias("logged_at"),
        utc_timestamp(json_string(d, "retriedAt")).alias("retried_at"),
    )


def host_details(entities: DataFrame) -> DataFrame:
    """Logging hosts with their machine facts."""
    d = F.col("detail")
    return entities.where(F.col("type") == M.HOST_TYPE).select(
        "id", F.col("value").alias("host"), *[json_string(d, k).alias(k) for k in M.HOST_DETAIL_FIELDS]
    )
