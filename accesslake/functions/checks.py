"""Load-validity checks of a parsed line, as column expressions.

A parsed line can still be refused by the store: its text must be valid UTF-8
without zero bytes, the client address must be an internet address, the verb
and protocol must be known, and the numbers must fit the signed columns. The
first failing check names the reject code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.inet import is_inet

_NUL = "\u0000"


def text_ok(value: Column) -> Column:
    """True when BINARY ``value`` is NULL or valid UTF-8 holding no zero byte."""
    s = value.cast("string")
    return value.isNull() | (F.is_valid_utf8(s) & (F.instr(s, _NUL) == 0))


def first_error(
    virtual_host: Column,
    remoteip: Column,
    request_time_us: Column,
    method: Column,
    path: Column,
    query_string: Column,
    protocol: Column,
    status: Column,
    size: Column,
    duration_us: Column,
    referrer: Column,
    user_agent: Column,
    content_type: Column,
) -> Column:
    """Reject code of the first failing check, NULL when the line can be stored.

    Text fields come first (dictionary entries are written before the fact row),
    then the fact columns in their stored order.
    """
    big = F.lit(str(M.BIGINT_MAX)).cast("decimal(20,0)")
    texts_ok = (F.instr(virtual_host, _NUL) == 0) & F.is_valid_utf8(virtual_host)
    for b in (path, query_string, referrer, user_agent, content_type):
        texts_ok = texts_ok & text_ok(b)
    return (
        F.when(~texts_ok, F.lit(M.ERR_TEXT))
        .when(~is_inet(remoteip), F.lit(M.ERR_IP))
        .when(request_time_us > big, F.lit(M.ERR_TIME))
        .when(~method.isin(*M.HTTP_VERBS), F.lit(M.ERR_METHOD))
        .when(~protocol.isin(*M.PROTOCOLS), F.lit(M.ERR_PROTOCOL))
        .when(status > M.SMALLINT_MAX, F.lit(M.ERR_STATUS))
        .when(size > big, F.lit(M.ERR_SIZE))
        .when(duration_us > big, F.lit(M.ERR_DURATION))
    )


def request_time(us: Column) -> Column:
    """TIMESTAMP_NTZ at ``us`` microseconds after 1970-01-01 00:00:00 (UTC wall
    time, exact, independent of the session time zone)."""
    return F.timestamp_add("MICROSECOND", us.cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def micros(time: Column) -> Column:
    """The microseconds that ``request_time`` turns into ``time``."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def duration(us: Column) -> Column:
    """DAY TO SECOND interval of ``us`` microseconds, exact over the whole range of BIGINT.

    Whole days are split off first, because only the seconds of an interval
    constructor are limited to 18 digits.
    """
    day = F.lit(86_400_000_000).cast("bigint")
    rest = us.cast("bigint") % day
    days = ((us.cast("bigint") - rest) / day).cast("int")
    return F.make_dt_interval(days, F.lit(0), F.lit(0), (rest.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
