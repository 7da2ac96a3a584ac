"""The dictionary: text values of six kinds (plus hosts and bad lines) with ids.

A value's identity is (type, exact text). Equal text under two types is two
entries. Existing entries keep their id and detail; new values get ids that no
entry uses, the same ones every time the same input meets the same dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake import model as M

# Hash buckets that spread id assignment over many tasks; each bucket ranks
# its own values and owns the ids of one residue modulo the bucket count.
ID_BUCKETS = 1024

# Kinds whose dictionaries grow too large to broadcast, the share of all lines
# from which one of their values is looked up apart, and the longest such value
# in characters. The three bound what is broadcast: 100 values of each kind.
LARGE_KINDS = ("path", "query_string", "referrer", "user_agent")
FREQUENT_SHARE = 0.01
FREQUENT_CHARS = 500


def entity_fanout(typed: DataFrame, types: tuple[str, ...] = M.LINE_ENTITY_TYPES) -> DataFrame:
    """One row per (line, filled text field): line_no, type, value, value_md5.

    ``typed`` holds line_no and one UTF-8 text column per entity kind. NULL
    fields give no row; the empty string is a value.
    """
    pairs = F.array(*[F.struct(F.lit(t).alias("type"), F.col(t).alias("value")) for t in types])
    return (
        typed.select("line_no", F.inline(pairs))
        .where(F.col("value").isNotNull())
        .withColumn("value_md5", F.md5(F.col("value")))
    )


def distinct_entities(fanout: DataFrame) -> DataFrame:
    """One row per (type, exact value): value_md5, occurrences, first_line_no.

    Partial aggregation combines each value map-side, so a value carried by a
    large share of all lines (the path '/') does not pile up in one task.
    """
    return fanout.groupBy("type", "value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("line_no").alias("first_line_no"),
    ).withColumn("value_md5", F.md5(F.col("value"))).select(
        "type", "value", "value_md5", "occurrences", "first_line_no"
    )


def new_entities(candidates: DataFrame, entities: DataFrame) -> DataFrame:
    """Candidates (type, value, ...) that ``entities`` does not hold under the same type."""
    known = entities.select("type", "value")
    return candidates.join(known, ["type", "value"], "left_anti")


def distinct_hashes(entities: DataFrame) -> bool:
    """Whether no two entries of one type have texts with the same 64-bit hash."""
    return entities.groupBy("type", F.xxhash64("value")).count().where("count > 1").isEmpty()


def max_id(entities: DataFrame) -> int:
    """Largest id in use (0 for an empty dictionary); a single scalar to the driver."""
    row = entities.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(new: DataFrame, base: int, order: tuple[str, ...] = ("first_line_no", "type", "value"),
               buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each row of ``new`` (distinct on type, value) an ``id`` above ``base``.

    Rows are hashed into ``buckets`` on (type, value); each bucket ranks its
    rows in its own task, and the value of rank r in bucket k gets
    ``base + (r - 1) * buckets + k + 1``. Buckets own disjoint residues, so ids
    never collide, no step needs the sizes of other buckets, and nothing
    passes through a single task. The result depends only on the input, so a
    rerun gives the same ids. Ids are not dense: the largest is about
    ``base + buckets * (rows in the fullest bucket)``.
    """
    bucket = F.pmod(F.xxhash64("type", "value"), F.lit(buckets)).cast("bigint")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)).cast("bigint")
    return (
        new.withColumn("_bucket", bucket)
        .withColumn("id", F.lit(base) + (rank - 1) * buckets + F.col("_bucket") + 1)
        .drop("_bucket")
    )


def upsert_entities(new_with_ids: DataFrame, entities: DataFrame) -> DataFrame:
    """Dictionary after get-or-create: every existing entry plus the new ones.

    Columns id, type, value, detail, is_new. Existing entries keep id and detail.
    """
    old = entities.select("id", "type", "value", "detail", F.lit(False).alias("is_new"))
    added = new_with_ids.select(
        "id", "type", "value", F.lit(None).cast("string").alias("detail"), F.lit(True).alias("is_new")
    )
    return old.unionByName(added)


def frequent_values(typed: DataFrame, columns: tuple[str, ...] = LARGE_KINDS) -> dict[str, list[str]]:
    """Per text column, the values that at least ``FREQUENT_SHARE`` of all lines carry, found with one small sketch each.

    Counts are estimates, so a value close to the share may be missing or extra;
    that changes how its id is looked up, not the id.
    """
    most = round(1 / FREQUENT_SHARE)
    short = {c: F.when(F.char_length(c) <= FREQUENT_CHARS, F.col(c)) for c in columns}
    row = typed.select(*(v.alias(c) for c, v in short.items())).agg(
        F.count(F.lit(1)).alias("_lines"), *(F.expr(f"approx_top_k({c}, {most}, {4 * most})").alias(c) for c in columns)).first()
    return {c: [top["item"] for top in row[c] or [] if top["item"] is not None and top["count"] >= FREQUENT_SHARE * row["_lines"]]
            for c in columns}


def resolve_ids(typed: DataFrame, dictionary: DataFrame, fields: dict[str, str] | None = None,
                suffix: str = "_id", frequent: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``<column><suffix>``: the dictionary id of each text column (NULL for NULL).

    ``fields`` maps text columns to their dictionary kind (default: the six
    line fields, each its own kind). One equi-join per column against that
    kind only. Adaptive execution broadcasts the small kinds (virtual hosts,
    content types, agents) from their measured size and shuffles the large ones.

    ``frequent`` names values of a column that many lines carry, such as the path
    '/' (see ``frequent_values``). Their ids come from a broadcast of just these
    entries. In the shuffle for all other values those lines have no text left
    to meet on and spread evenly over the tasks.
    """
    fields = fields or {t: t for t in M.LINE_ENTITY_TYPES}
    apart = {c: values for c, values in (frequent or {}).items() if values and c in fields}
    out = typed.withColumn("_spread", F.xxhash64(*typed.columns)) if apart else typed
    for column, values in apart.items():
        few = dictionary.where((F.col("type") == fields[column]) & F.col("value").isin(values)).select(
            F.col("value").alias("_few_value"), F.col("id").alias("_few_id"))
        rest = dictionary.where((F.col("type") == fields[column]) & ~F.col("value").isin(values)).select(
            F.col("value").alias("_rest_value"), F.col("id").alias("_rest_id"), F.lit(0).cast("bigint").alias("_rest_spread"))
        found = F.col("_few_id").isNotNull() | F.col(column).isNull()
        out = out.join(F.broadcast(few), F.col(column) == F.col("_few_value"), "left")
        out = out.withColumn("_text", F.when(~found, F.col(column))).withColumn("_part", F.when(found, F.col("_spread")).otherwise(0))
        out = out.join(rest, (F.col("_text") == F.col("_rest_value")) & (F.col("_part") == F.col("_rest_spread")), "left")
        out = out.withColumn(f"{column}{suffix}", F.coalesce("_few_id", "_rest_id")).drop(
            "_few_value", "_few_id", "_text", "_part", "_rest_value", "_rest_id", "_rest_spread")
    out = out.drop("_spread")
    for column, kind in fields.items():
        if column in apart:
            continue
        dim = dictionary.where(F.col("type") == kind).select(
            F.col("value").alias(f"_v_{column}"), F.col("id").alias(f"{column}{suffix}")
        )
        out = out.join(dim, out[column] == dim[f"_v_{column}"], "left").drop(f"_v_{column}")
    return out


def find_entity(entities: DataFrame, type_: str, value: str) -> DataFrame:
    """The entry with exactly this type and value, or no row."""
    return entities.where((F.col("type") == type_) & (F.col("value") == value)).select(
        "id", "type", "value", "detail"
    )


def find_entity_by_id(entities: DataFrame, id_: int) -> DataFrame:
    """The entry with this id, whatever its type, or no row."""
    return entities.where(F.col("id") == id_).select("id", "type", "value", "detail")


def dictionary_sizes(entities: DataFrame) -> DataFrame:
    """Per type: entries, entries without detail, longest value in characters."""
    return entities.groupBy("type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("detail").isNull()).alias("null_detail"),
        F.max(F.char_length("value")).cast("int").alias("max_value_chars"),
    )
