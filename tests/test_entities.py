"""Laws of the dictionary operators."""

from pyspark.sql import functions as F

from accesslake import catalog
from accesslake.operators import entities as ent
from accesslake.sources.tables import read_table


def test_fanout_gives_two_to_six_rows_per_line(spark, small):
    fan = catalog.entity_fanout(spark, small)
    per_line = fan.groupBy("line_no").count()
    stats = per_line.agg(F.min("count"), F.max("count")).first()
    assert 2 <= stats[0] and stats[1] <= 6
    assert fan.where(F.col("value_md5") != F.md5("value")).count() == 0


def test_same_text_of_two_kinds_is_two_entries(spark):
    typed = spark.createDataFrame(
        [(1, "vh.example", "/", None, "vh.example", None, None)],
        "line_no bigint, virtual_host string, path string, query_string string, referrer string, "
        "user_agent string, content_type string")
    d = ent.distinct_entities(ent.entity_fanout(typed))
    assert sorted(r["type"] for r in d.collect()) == ["path", "referrer", "virtual_host"]


def test_assigned_ids_are_distinct_fresh_and_repeatable(spark):
    rows = [("path", f"/p{i}", i) for i in range(500)] + [("referrer", f"/p{i}", i) for i in range(50)]
    new = spark.createDataFrame(rows, "type string, value string, first_line_no bigint")
    a = ent.assign_ids(new, 1000, buckets=7).collect()
    b = ent.assign_ids(new, 1000, buckets=7).collect()
    ids = [r["id"] for r in a]
    assert len(set(ids)) == len(rows) and min(ids) > 1000
    assert {(r["type"], r["value"]): r["id"] for r in a} == {(r["type"], r["value"]): r["id"] for r in b}


def test_new_entities_ignore_other_kinds(spark):
    cands = spark.createDataFrame([("path", "/a", 1), ("referrer", "/a", 1)], "type string, value string, first_line_no bigint")
    known = spark.createDataFrame([(1, "path", "/a", None)], "id bigint, type string, value string, detail string")
    assert [r["type"] for r in ent.new_entities(cands, known).collect()] == ["referrer"]


def test_upsert_again_with_its_own_result_adds_nothing(spark, small):
    entities = read_table(spark, small, "entities")
    fanout = catalog.entity_fanout(spark, small)
    first = ent.upsert_entities(
        ent.assign_ids(ent.new_entities(ent.distinct_entities(fanout), entities)
                       .select("type", "value", "first_line_no"), ent.max_id(entities)), entities)
    again = ent.new_entities(ent.distinct_entities(fanout), first)
    assert again.count() == 0
    assert first.select("type", "value").distinct().count() == first.count()
    assert first.select("id").distinct().count() == first.count()


def test_resolved_ids_match_the_dictionary(spark, small):
    resolved = catalog.resolve_entity_ids(spark, small)
    typed = catalog.typed_access_rows(spark, small)
    ents = read_table(spark, small, "entities")
    joined = resolved.join(typed.select("line_no", F.col("path").alias("path_text")), "line_no")
    known = joined.join(ents.where(F.col("type") == "path").select(F.col("value").alias("path_text"), F.col("id").alias("known")), "path_text")
    assert known.where(F.col("known") != F.col("path")).count() == 0
    assert resolved.where(F.col("path").isNull() | F.col("virtual_host").isNull()).count() == 0
