"""User-agent enrichment from lookup results.

Lookups are a table of fetched bodies; an agent entry without detail takes the
latest usable body for its exact text. Lookups that failed (other status, a
body that is not a JSON object) change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import is_json_object


def usable_lookups(agent_lookups: DataFrame) -> DataFrame:
    """Lookups with status 200 and a JSON-object body."""
    return agent_lookups.where((F.col("http_status") == 200) & is_json_object(F.col("body")))


def agent_columns(df: DataFrame, body: str = "body") -> list:
    """The 12 lookup fields of ``body`` as string columns (NULL for a missing key)."""
    return [F.get_json_object(F.col(body), f"$.{k}").alias(k) for k in M.AGENT_FIELDS]


def agent_detail_columns(agent_lookups: DataFrame) -> DataFrame:
    """Usable lookups with their body read into 12 columns; exact repeats once."""
    ok = usable_lookups(agent_lookups).dropDuplicates()
    return ok.select("user_agent", "fetched_at", *agent_columns(ok))


def chosen_lookups(agent_lookups: DataFrame) -> DataFrame:
    """Per agent text: the usable lookup with the latest fetched_at (ties: smallest body)."""
    w = Window.partitionBy("user_agent").orderBy(F.col("fetched_at").desc(), F.col("body").asc())
    return (
        usable_lookups(agent_lookups)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("user_agent", "body")
    )


def enrich_user_agents(entities: DataFrame, agent_lookups: DataFrame) -> DataFrame:
    """Agent entries without detail that a usable lookup can fill: id, user_agent,
    body (the new detail) and the 12 fields."""
    targets = entities.where((F.col("type") == "user_agent") & F.col("detail").isNull()).select(
        "id", F.col("value").alias("user_agent"))
    found = targets.join(chosen_lookups(agent_lookups), "user_agent", "inner")
    return found.select("id", "user_agent", *agent_columns(found), "body")
