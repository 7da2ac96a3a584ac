"""The star view: stored facts with every dictionary id replaced by its text.

Each id column is joined to the dictionary entries of its own kind only. The
dictionary is read once per kind with the kind as a partition filter, and a
caller may ask for just the dimensions it needs: an unused dimension costs no
join at all. Join strategy is left to adaptive execution, which broadcasts a
kind whose measured size is small and shuffles (splitting skewed ids) otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.inet import with_inet_text
from accesslake.operators.lookup import look_up

VIEW_COLUMNS = (
    "hostname_id",
    "hostname",
    "virtual_host_id",
    "virtual_host",
    "remoteip",
    "request_time",
    "method",
    "protocol",
    "path_id",
    "path",
    "query_string_id",
    "query_string",
    "status",
    "size",
    "duration_us",
    "referrer_id",
    "referrer",
    "user_agent_id",
    "user_agent",
    "content_type_id",
    "content_type",
)

ALL_DIMENSIONS = tuple(M.FACT_ID_TYPES)

#: Ids of one text that a filter names one by one.
MANY_IDS = 10


def dimension(entities: DataFrame, column: str) -> DataFrame:
    """(``<column>_id``, ``<column>``) pairs of the dictionary kind of fact column ``column``."""
    kind = M.FACT_ID_TYPES[column]
    return entities.where(F.col("type") == kind).select(
        F.col("id").alias(f"_{column}_key"), F.col("value").alias(column)
    )


def with_texts(facts: DataFrame, entities: DataFrame, dims: Iterable[str] = ALL_DIMENSIONS) -> DataFrame:
    """``facts`` with each id column in ``dims`` renamed ``<dim>_id`` and its text
    added as ``<dim>``; NULL or unknown ids give NULL text, fact rows are never lost."""
    out = facts
    for dim in dims:
        d = dimension(entities, dim)
        out = out.withColumnRenamed(dim, f"{dim}_id")
        out = out.join(d, out[f"{dim}_id"] == d[f"_{dim}_key"], "left").drop(f"_{dim}_key")
    return out


def texts_by_part(facts: DataFrame, entities: DataFrame, also: dict[str, DataFrame] | None = None) -> DataFrame:
    """``facts`` of a store (see ``Store.fact_parts``) with the text in place of each id; unlike ``with_texts`` it moves them only once.

    For reading all texts of many facts. ``also`` names further columns of ids, each
    with a table (id, found) of what replaces them.
    """
    dictionary = entities.where(F.col("type").isin(*M.FACT_ID_TYPES.values())).select("type", F.col("id").alias("key"), F.col("value").alias("found"))
    for column, table in (also or {}).items():
        dictionary = dictionary.unionByName(table.select(F.lit(column).alias("type"), F.col("id").alias("key"), "found"))
    return look_up(facts.drop("batch", "request_date"), M.FACT_ID_TYPES | {column: column for column in also or {}}, dictionary)


def access_log_view(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """All 21 view columns, one row per fact row (repeats kept)."""
    out = with_inet_text(with_texts(facts, entities), "remoteip", "_remoteip_text")
    return out.drop("remoteip").withColumnRenamed("_remoteip_text", "remoteip").select(*VIEW_COLUMNS)


def facts_with_text(facts: DataFrame, entities: DataFrame, column: str, value: str) -> DataFrame:
    """Fact rows whose ``column`` id stands for exactly ``value``.

    The text is looked up in that kind of the dictionary first, when this function is
    called. The one id it normally has becomes a constant in the filter on the
    facts, so the scan skips files and row groups by their statistics and Bloom
    filters. A dictionary that repeats the text under more than ``MANY_IDS`` ids
    is joined instead.
    """
    ids = dimension(entities, column).where(F.col(column) == F.lit(value)).select(f"_{column}_key")
    few = [r[0] for r in ids.limit(MANY_IDS + 1).collect()]
    if len(few) > MANY_IDS:
        return facts.join(ids, facts[column] == ids[f"_{column}_key"], "left_semi")
    return facts.where(F.col(column).isin(few) if few else F.lit(False))
