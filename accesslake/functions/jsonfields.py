"""Reading and writing the JSON ``detail`` of dictionary entries.

Detail is stored as JSON text. Readers take one key at a time with its JSON
kind checked: a missing key, a JSON null, a value of another kind, a detail
that is not a JSON object or a NULL detail all give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant(detail: Column) -> Column:
    return F.try_parse_json(detail)


def is_json_object(detail: Column) -> Column:
    """True when ``detail`` is a JSON object (NULL detail gives False)."""
    return F.coalesce(F.schema_of_variant(_variant(detail)).startswith("OBJECT"), F.lit(False))


def _field(detail: Column, key: str) -> Column:
    v = _variant(detail)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.try_variant_get(v, f"$.{key}", "variant"))


def json_string(detail: Column, key: str) -> Column:
    """The string value of ``key``; NULL unless it is a JSON string."""
    f = _field(detail, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def json_bigint(detail: Column, key: str) -> Column:
    """The integer value of ``key`` as BIGINT; NULL unless it is a JSON integer that fits."""
    f = _field(detail, key)
    return F.when(F.schema_of_variant(f).isin(*_INTEGER_KINDS), F.try_variant_get(f, "$", "bigint"))


def has_key(detail: Column, key: str) -> Column:
    """True when ``detail`` is a JSON object holding ``key`` (its value may be null)."""
    keys = F.json_object_keys(detail)
    return F.coalesce(F.array_contains(keys, key), F.lit(False)) & is_json_object(detail)


def utc_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ in UTC from ISO text; an offset is applied, text without one
    is read as UTC. Session time zone plays no part. Unreadable text gives NULL."""
    zoned = text.rlike(r"(?i)(z|:[0-9.]+ ?[+-][0-9]{2}(:?[0-9]{2})?)$")
    dated = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    with_zone = F.when(zoned, text).when(dated, F.concat(text, F.lit("T00:00:00+00:00"))).otherwise(F.concat(text, F.lit("+00:00")))
    instant = F.try_to_timestamp(with_zone)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text with a +00:00 offset for a UTC TIMESTAMP_NTZ."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def _as_variant(value: Column) -> Column:
    return F.try_variant_get(F.parse_json(F.to_json(F.struct(value.alias("v")))), "$.v", "variant")


def with_keys(detail: Column, updates: dict[str, Column]) -> Column:
    """JSON object text: ``detail``'s keys, each keeping its JSON kind, with
    ``updates`` put in (an existing key is replaced). A detail that is not a
    JSON object counts as an empty object."""
    current = F.coalesce(
        F.from_json(detail, "map<string,variant>"), F.create_map().cast("map<string,variant>")
    )
    kept = F.map_filter(current, lambda k, v: ~k.isin(*updates.keys()))
    added = F.create_map(*[x for k, c in updates.items() for x in (F.lit(k), _as_variant(c))])
    return F.to_json(F.map_concat(kept, added))


def json_text_object(fields: dict[str, Column]) -> Column:
    """JSON object text with one key per entry of ``fields`` (NULL becomes JSON null)."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})
