"""Column expressions that split an access-log line into its 13 fields.

The whole parse is plain Spark SQL expressions, so it runs inside whole-stage
codegen on the executors. One regular expression recognises a line; a single
``regexp_replace`` rewrites a matching line into its 13 captured groups joined
by U+0001 and ``split`` cuts them apart. That evaluates the pattern once per
line instead of once per field. Lines that already contain U+0001 cannot use
the separator and take ``regexp_extract`` per group instead.

The pattern uses possessive quantifiers: a field is read greedily and never
given back, the way a scanner reads it, and very long paths cannot make the
matcher backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslake.model import UINT16_MAX, UINT64_MAX

# Body of a quoted field: runs of ordinary characters, \x with one or two hex
# digits, or a backslash followed by one of b f n r t v " \.
QUOTED_BODY = r'(?:[^\\"]++|\\x[0-9A-Fa-f]{1,2}+|\\[bfnrtv"\\])*+'
QUOTED = '"(' + QUOTED_BODY + ')"'
# The query field keeps its leading '?' in the group, so that "" (no query) and
# "?" (empty query) stay apart.
QUERY_QUOTED = r'"((?:\?' + QUOTED_BODY + r')?+)"'

# virtual host, ip, time, method, path, query, protocol, status, size,
# duration, referrer, agent, content type; trailing text is ignored.
LINE_PATTERN = (
    r"^\s*+(\S++)\s++(\S++)\s++(\d++)\s*+([A-Z]++)\s*+"
    + QUOTED
    + r"\s*+"
    + QUERY_QUOTED
    + r"\s*+(\S++)\s++(\d++)\s*+(\d++)\s*+(\d++)\s*+"
    + QUOTED
    + r"\s*+"
    + QUOTED
    + r"\s*+"
    + QUOTED
    + r"[\s\S]*+$"
)

FIELD_NAMES = (
    "virtual_host",
    "remoteip",
    "time_raw",
    "method",
    "path_raw",
    "query_raw",
    "protocol",
    "status_raw",
    "size_raw",
    "duration_raw",
    "referrer_raw",
    "agent_raw",
    "content_type_raw",
)

_SEP = "\u0001"
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, 14))

# Escape tokens of a quoted body and the byte (as two hex digits) each stands for.
_SIMPLE_ESCAPES = {
    "\\b": "08",
    "\\f": "0C",
    "\\n": "0A",
    "\\r": "0D",
    "\\t": "09",
    "\\v": "0B",
    '\\"': "22",
    "\\\\": "5C",
}
_TOKEN_PATTERN = r'\\x[0-9A-Fa-f]{1,2}|\\[bfnrtv"\\]|[^\\]+'


def raw_groups(line: Column) -> Column:
    """ARRAY<STRING>: the 13 raw groups of a line that matches, a 1-element array
    (or NULL) for one that does not. Select it once and pass the column to
    ``line_fields`` so the pattern is not evaluated twice."""
    fast = F.split(F.regexp_replace(line, F.lit(LINE_PATTERN), F.lit(_REPLACEMENT)), _SEP, -1)
    slow = F.when(
        line.rlike(LINE_PATTERN),
        F.array(*[F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, 14)]),
    )
    return F.when(F.instr(line, _SEP) > 0, slow).otherwise(fast)


def line_fields(groups: Column) -> Column:
    """The 13 raw groups of a matching line, NULL for a line that does not match."""
    return F.when(F.size(groups) == 13, groups)


def decode_escapes(body: Column) -> Column:
    """Exact bytes (BINARY) of an escaped quoted-field body.

    ``\\xH`` / ``\\xHH`` give one byte, the named escapes their control byte,
    every other character its UTF-8 bytes. Bodies without a backslash are just
    their UTF-8 encoding, which skips the tokenising work for most values.
    """

    def token_hex(tok: Column) -> Column:
        expr = F.when(tok.startswith("\\x"), F.lpad(F.substring(tok, 3, 2), 2, "0"))
        for esc, byte in _SIMPLE_ESCAPES.items():
            expr = expr.when(tok == F.lit(esc), F.lit(byte))
        return expr.otherwise(F.hex(tok))

    tokens = F.regexp_extract_all(body, F.lit(_TOKEN_PATTERN), F.lit(0))
    decoded = F.unhex(F.array_join(F.transform(tokens, token_hex), ""))
    return F.when(F.instr(body, "\\") > 0, decoded).otherwise(body.cast("binary"))


def unsigned(raw: Column) -> Column:
    """Digits as DECIMAL(20,0); NULL when over 2^64-1 (does not fit an unsigned 64-bit)."""
    d = raw.try_cast("decimal(20,0)")
    return F.when(d <= F.lit(str(UINT64_MAX)).cast("decimal(20,0)"), d)


def parsed_columns(fields: Column) -> list[Column]:
    """Typed parse result from the 13 raw groups (only meaningful when they parsed)."""
    g = [fields.getItem(i) for i in range(13)]
    query = g[5]
    status = g[7].try_cast("int")

    def clf(raw: Column) -> Column:
        return F.when(raw != "-", decode_escapes(raw))

    return [
        g[0].alias("virtual_host"),
        g[1].alias("remoteip"),
        unsigned(g[2]).alias("request_time_us"),
        g[3].alias("method"),
        decode_escapes(g[4]).alias("path"),
        F.when(query != "", decode_escapes(F.substring(query, 2, 1 << 30))).alias("query_string"),
        g[6].alias("protocol"),
        F.when(status <= UINT16_MAX, status).alias("status"),
        unsigned(g[8]).alias("size"),
        unsigned(g[9]).alias("duration_us"),
        clf(g[10]).alias("referrer"),
        clf(g[11]).alias("user_agent"),
        clf(g[12]).alias("content_type"),
        g[4].alias("path_raw"),
    ]


def parses(fields: Column, numbers: list[Column]) -> Column:
    """True when the raw groups form a complete line and every number is in range."""
    ok = fields.isNotNull()
    for n in numbers:
        ok = ok & n.isNotNull()
    return ok
