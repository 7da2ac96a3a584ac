"""Retrying stored uninsertable lines.

A line refused once may load later (a rule changed, a passing failure). The
backlog is every uninsertable entry not yet retried; each is parsed and
validated again: it is stored when it now loads and its detail names the
logging host, reclassified when it no longer parses, and otherwise marked
retried with the current reason so it is not tried again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import json_bigint
from accesslake.operators.classify import classify

OUT_FAILED = "failed"


def backlog(entities: DataFrame) -> DataFrame:
    """Uninsertable entries whose detail has no retriedAt (absent or null)."""
    return entities.where(
        (F.col("type") == M.UNINSERTABLE_TYPE) & F.get_json_object("detail", "$.retriedAt").isNull()
    ).select("id", F.col("value").alias("line"), json_bigint(F.col("detail"), "hostnameId").alias("hostname_id"),
             "detail")


def retry_backlog(entities: DataFrame, n: int) -> DataFrame:
    """The ``n`` oldest (smallest id) entries due for a retry: a top-n, not a sort of all."""
    return backlog(entities).orderBy("id").limit(n).select("id", "line", "hostname_id")


def retry_outcomes(entities: DataFrame) -> DataFrame:
    """Every backlog entry with its parse result and outcome and error.

    outcome: 'unparsable' when the text no longer parses; 'stored' when it
    loads and hostnameId is known; else 'failed' with the reject code, or
    'missing_host' for a loadable line without a host.
    """
    lines = backlog(entities).withColumn("line_no", F.col("id"))
    c = classify(lines)
    outcome = (
        F.when(~F.col("parse_ok"), F.lit(M.OUT_UNPARSABLE))
        .when(F.col("error").isNull() & F.col("hostname_id").isNotNull(), F.lit(M.OUT_STORED))
        .otherwise(F.lit(OUT_FAILED))
    )
    err = F.when(outcome == OUT_FAILED, F.coalesce(F.col("error"), F.lit(M.ERR_MISSING_HOST)))
    return c.withColumn("retry_outcome", outcome).withColumn("retry_error", err)
