"""Integrity audits of the store.

Parquet tables enforce no constraints, so the rules the store relies on are
checked by jobs that report offenders: required fact columns, references from
facts to the dictionary, and bad lines that must record their logging host.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import has_key


def audit_not_null(facts: DataFrame) -> DataFrame:
    """NULL count of every required fact column, in one pass over the facts."""
    counts = facts.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in M.REQUIRED_FACT_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in M.REQUIRED_FACT_COLUMNS)
    return counts.selectExpr(f"stack({len(M.REQUIRED_FACT_COLUMNS)}, {pairs}) AS (column_name, null_rows)")


def audit_references(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Per id column: fact rows and distinct ids with no dictionary entry of the right kind.

    The facts are first reduced to (column, id, rows) - one row per distinct id
    per column, combined map-side - and only that is anti-joined to the
    dictionary, so the join never sees the fact rows themselves.
    """
    refs = facts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("type"),
                                    F.col(c).alias("id")) for c, k in M.FACT_ID_TYPES.items()]))
    ).where(F.col("id").isNotNull())
    per_id = refs.groupBy("column_name", "type", "id").agg(F.count(F.lit(1)).alias("rows"))
    orphans = per_id.join(entities.select("type", "id"), ["type", "id"], "left_anti")
    found = orphans.groupBy("column_name").agg(
        F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids"))
    names = facts.sparkSession.createDataFrame([(c,) for c in M.FACT_ID_TYPES], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_ids", F.lit(0)).cast("bigint").alias("orphan_ids"),
    )


def audit_bad_lines(entities: DataFrame) -> DataFrame:
    """Bad-line entries whose detail does not record hostnameId."""
    return entities.where(
        F.col("type").isin(*M.BAD_LINE_TYPES) & ~has_key(F.col("detail"), "hostnameId")
    ).select("id", "type", "value")
