"""Repeated deliveries of large tables."""

from pyspark.sql import functions as F

from accesslake.sources.lines import single_deliveries


def test_one_row_of_each_number_is_left(spark, workdir):
    # made-up numbers: 0 to 6 several times each, 10 to 99 once, and two rows without a number
    rows = spark.range(100).select(F.when(F.col("id") < 10, F.col("id") % 7).otherwise(F.col("id")).alias("line_no"), F.lit("x").alias("line"))
    rows = rows.union(spark.sql("SELECT CAST(NULL AS BIGINT), 'y' FROM range(2)"))
    got = single_deliveries(rows, workdir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.dropDuplicates(["line_no"]).collect()), key=str)
    assert got.count() == 7 + 90 + 1
