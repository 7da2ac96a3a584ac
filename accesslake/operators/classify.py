"""Parse and validate delivered lines: the core of every ingest.

``classify`` turns each line into its 13 typed fields (or finds it does not
parse), decides whether the store can take it and gives the reject code when
not. It is a pure projection, so Spark runs it in the scan stage, partition by
partition, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.checks import first_error, request_time
from accesslake.functions.parse import line_fields, parsed_columns, parses, raw_groups

PARSED_FIELDS = (
    "virtual_host",
    "remoteip",
    "request_time_us",
    "method",
    "path",
    "query_string",
    "protocol",
    "status",
    "size",
    "duration_us",
    "referrer",
    "user_agent",
    "content_type",
)

TEXT_FIELDS = M.LINE_ENTITY_TYPES


def parse(lines: DataFrame) -> DataFrame:
    """Add the parsed fields, ``path_raw`` and ``parse_ok`` to every row of ``lines``."""
    keep = [c for c in lines.columns]
    df = lines.select(*keep, raw_groups(F.col("line")).alias("_groups"))
    df = df.select(*keep, line_fields(F.col("_groups")).alias("_fields"))
    df = df.select(*keep, "_fields", *parsed_columns(F.col("_fields")))
    ok = parses(F.col("_fields"), [F.col(c) for c in ("request_time_us", "status", "size", "duration_us")])
    return df.withColumn("parse_ok", ok).drop("_fields")


def classify(lines: DataFrame) -> DataFrame:
    """Parse and validate: adds parsed fields, ``parse_ok``, ``error`` and ``outcome``.

    ``outcome`` is 'stored' for a line the store takes, 'unparsable' when the
    line does not parse and 'uninsertable' when it parses but is refused.
    """
    df = parse(lines)
    err = first_error(*[F.col(c) for c in PARSED_FIELDS])
    df = df.withColumn("error", F.when(F.col("parse_ok"), err))
    outcome = (
        F.when(~F.col("parse_ok"), F.lit(M.OUT_UNPARSABLE))
        .when(F.col("error").isNotNull(), F.lit(M.OUT_UNINSERTABLE))
        .otherwise(F.lit(M.OUT_STORED))
    )
    return df.withColumn("outcome", outcome)


def where_once(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, every column computed once.

    A plain filter on a computed column is pushed beneath the projection that
    computes it, with the column's whole expression inlined, so the parse would
    run twice (and its checks many times over). Emitting the row or nothing
    from a generator is the same filter, but nothing can be pushed beneath it.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))


def typed_columns() -> list:
    """Fact-row columns of a stored line: text decoded to UTF-8, numbers narrowed."""
    return [
        F.col("virtual_host"),
        F.col("remoteip"),
        request_time(F.col("request_time_us")).alias("request_time"),
        F.col("method"),
        F.col("path").cast("string").alias("path"),
        F.col("query_string").cast("string").alias("query_string"),
        F.col("protocol"),
        F.col("status").cast("smallint").alias("status"),
        F.col("size").cast("bigint").alias("size"),
        F.col("duration_us").cast("bigint").alias("duration_us"),
        F.col("referrer").cast("string").alias("referrer"),
        F.col("user_agent").cast("string").alias("user_agent"),
        F.col("content_type").cast("string").alias("content_type"),
    ]


def typed_rows(classified: DataFrame, *extra: str) -> DataFrame:
    """Storable lines of ``classified`` as typed rows: line_no, ``extra`` columns, fact fields."""
    stored = where_once(classified, F.col("outcome") == M.OUT_STORED)
    return stored.select("line_no", *extra, *typed_columns())
