"""Retention of stored facts.

The cut-off is midnight UTC at the start of the day ``as_of - days_to_keep``,
so expiry always takes whole days. With facts partitioned by request date a
purge is a matter of dropping date partitions; the row filter below is the
same condition and prunes partitions when the date column is present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cutoff(as_of: dt.date, days_to_keep: int) -> dt.datetime:
    """Midnight starting the first day that is kept."""
    day = as_of - dt.timedelta(days=days_to_keep)
    return dt.datetime(day.year, day.month, day.day)


def _cut_col(as_of: dt.date, days_to_keep: int):
    return F.lit(cutoff(as_of, days_to_keep).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def expired(facts: DataFrame, as_of: dt.date, days_to_keep: int) -> DataFrame:
    """Fact rows with request_time strictly before the cut-off (repeats kept)."""
    return facts.where(F.col("request_time") < _cut_col(as_of, days_to_keep))


def kept(facts: DataFrame, as_of: dt.date, days_to_keep: int) -> DataFrame:
    """Fact rows a purge keeps; rows without a request time are kept."""
    return facts.where(~(F.col("request_time") < _cut_col(as_of, days_to_keep)) | F.col("request_time").isNull())


def purge_plan(facts: DataFrame, as_of: dt.date, days_to_keep: int) -> DataFrame:
    """Expired rows per UTC request date: the whole days a purge drops."""
    return expired(facts, as_of, days_to_keep).groupBy(F.to_date("request_time").alias("request_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
