"""How many things go on at the same moment: requests a host serves, targets a client probes.

Both reports turn their rows into changes of a running number (+1 where something
begins, -1 where it ends) and add them up in order of time. One host or client may
own a large share of all rows, so its changes are first added up for each moment and
minute where they are; a task then orders the moments of one minute only, and starts
from the number that the minutes before it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake.functions.checks import micros, request_time

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def running_number(changes: DataFrame, key: str) -> DataFrame:
    """The running number of each ``key`` at every moment ``at_us`` that ``changes`` (key, at_us, change) names: key, at_us, number.

    ``changes`` is read twice, so it should be a stored table.
    """
    minute = F.col("at_us") - F.pmod("at_us", F.lit(MINUTE_US))
    moments = changes.groupBy(key, minute.alias("_minute"), "at_us").agg(F.sum("change").alias("_change"))
    minutes = changes.groupBy(key, minute.alias("_minute")).agg(F.sum("change").alias("_change"))
    before = Window.partitionBy(key).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(key, "_minute", F.coalesce(F.sum("_change").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_minute").orderBy("at_us").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("_within", F.sum("_change").over(within)).join(minutes, [key, "_minute"]).select(
        key, "at_us", (F.col("_before") + F.col("_within")).alias("number"))


def request_changes(requests: DataFrame) -> DataFrame:
    """Begin and end of each of ``requests`` (host, request_time, duration_us): host, at_us, change, started.

    A request of 0 microseconds counts for 1. One that runs beyond the last
    representable time never ends. Midnight of the day it starts on is named
    with a change of 0, so that the number at the start of the day is known.
    """
    rows = requests.select("host", micros(F.col("request_time")).alias("_from"), F.greatest("duration_us", F.lit(1)).alias("_for"))
    change = lambda at, by, started: F.struct(at.alias("at_us"), F.lit(by).alias("change"), F.lit(started).alias("started"))
    start = F.col("_from")
    return rows.select("host", F.inline(F.array(
        change(start, 1, 1), change(F.try_add("_from", "_for"), -1, 0), change(start - F.pmod(start, F.lit(DAY_US)), 0, 0),
    ))).where("at_us is not null").groupBy("host", "at_us").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))


def peak_load(changes: DataFrame) -> DataFrame:
    """Per host and day on which requests start: host, request_date, started, peak_requests, peak_at (earliest moment of the peak).

    ``changes`` is the stored result of ``request_changes``.
    """
    day = (F.col("at_us") - F.pmod("at_us", F.lit(DAY_US))).alias("_day")
    started = changes.groupBy("host", day).agg(F.sum("started").alias("started")).where("started > 0")
    peaks = running_number(changes, "host").groupBy("host", day).agg(F.max(F.struct("number", (-F.col("at_us")).alias("early"))).alias("_peak"))
    return started.join(peaks, ["host", "_day"]).select(
        "host", F.to_date(request_time(F.col("_day"))).alias("request_date"), "started",
        F.col("_peak.number").alias("peak_requests"), request_time(-F.col("_peak.early")).alias("peak_at"))


def probe_changes(requests: DataFrame, window: dt.timedelta) -> DataFrame:
    """When each target begins and stops counting for a client: remoteip, at_us, change.

    A target (virtual_host, path) counts from a failing request (status 400 to
    499) until ``window`` after the last one that follows within ``window``.
    Requests for one target in the same slot of that length are always one such
    stretch, so only its first and last are kept before anything is ordered.
    """
    length = F.lit(window // dt.timedelta(microseconds=1))
    failing = requests.where(F.col("status").between(400, 499)).select("remoteip", "virtual_host", "path", micros(F.col("request_time")).alias("_at"))
    target = ["remoteip", "virtual_host", "path"]
    slots = failing.groupBy(*target, (F.col("_at") - F.pmod("_at", length)).alias("_slot")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    order = Window.partitionBy(*target).orderBy("_slot")
    apart = lambda earlier, later: F.coalesce(later - earlier >= length, F.lit(True))
    ends = slots.select("remoteip", "_first", "_last", apart(F.lag("_last").over(order), F.col("_first")).alias("_begins"),
                        apart(F.col("_last"), F.lead("_first").over(order)).alias("_stops"))
    change = lambda when, at, by: F.struct(F.when(when, at).alias("at_us"), F.lit(by).alias("change"))
    return ends.select("remoteip", F.inline(F.array(
        change(F.col("_begins"), F.col("_first"), 1), change(F.col("_stops"), F.try_add("_last", length), -1),
    ))).where("at_us is not null")


def probing_clients(changes: DataFrame, min_paths: int) -> DataFrame:
    """Clients that probed ``min_paths`` targets at some moment: remoteip, detected_at (first such moment), peak_paths.

    ``changes`` is the stored result of ``probe_changes``. The number only grows
    at failing requests, so these are the moments found.
    """
    return running_number(changes, "remoteip").where(F.col("number") >= min_paths).groupBy("remoteip").agg(
        request_time(F.min("at_us")).alias("detected_at"), F.max("number").alias("peak_paths"))
