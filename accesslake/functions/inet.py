"""Internet addresses as column expressions: validity and canonical text.

Spark has no inet type, so an address is kept as text, checked against the
standard IPv4 and IPv6 text forms (each optionally with a /prefix), and shown
the way an inet column displays it: with its prefix length and, for IPv6, in
the RFC 5952 shortest lower-case form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[1-9][0-9]|0{0,2}[0-9])"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_H16 = r"[0-9A-Fa-f]{1,4}"


def _ipv6_pattern() -> str:
    """All RFC 4291 text forms: 8 groups, or one '::' standing for at least one
    zero group; the last 32 bits may be written as a dotted IPv4 address."""
    alts = []
    for tail_groups, tail in ((0, ""), (2, IPV4)):
        total = 8 - tail_groups
        sep_tail = (":" + tail) if tail else ""
        # no compression
        alts.append(rf"(?:{_H16}:){{{total - 1}}}{_H16}{sep_tail}" if not tail else rf"(?:{_H16}:){{{total}}}{tail}")
        # '::' with `left` groups before it and up to total-1-left after it
        for left in range(0, total):
            right_max = total - 1 - left
            lhs = "" if left == 0 else rf"(?:{_H16}:){{{left - 1}}}{_H16}"
            if tail:
                rhs = rf"(?:{_H16}:){{0,{right_max}}}{tail}"
            elif right_max == 0:
                rhs = ""
            else:
                rhs = rf"(?:(?:{_H16}:){{0,{right_max - 1}}}{_H16})?"
            alts.append(lhs + "::" + rhs)
    return "(?:" + "|".join(alts) + ")"


IPV6 = _ipv6_pattern()
INET_PATTERN = (
    rf"^(?:{IPV4}(?:/(?:3[0-2]|[12]?[0-9]))?|{IPV6}(?:/(?:12[0-8]|1[01][0-9]|[1-9]?[0-9]))?)$"
)


def is_inet(addr: Column) -> Column:
    """True for an IPv4 or IPv6 address in standard text form, with optional prefix."""
    return F.coalesce(addr.rlike(INET_PATTERN), F.lit(False))


def _group_count(part: Column) -> Column:
    """Number of ':'-separated groups in ``part`` ('' has none)."""
    return F.when(part == "", F.lit(0)).otherwise(F.length(part) - F.length(F.regexp_replace(part, ":", "")) + 1)


def network_text(addr: Column) -> Column:
    """The network of a valid address, without prefix: an IPv4 address with 0 as its last
    number, or the first 48 bits of an IPv6 address in RFC 5952 form."""
    plain = F.lower(F.substring_index(addr, "/", 1))
    # a dotted end lies outside the first 48 bits
    v6 = F.regexp_replace(plain, r"[0-9]+(\.[0-9]+){3}$", "0:0")
    left = F.array_remove(F.split(F.substring_index(v6, "::", 1), ":"), "")
    right = F.when(F.instr(v6, "::") > 0, F.array_remove(F.split(F.substring_index(v6, "::", -1), ":"), "")).otherwise(
        F.array().cast("array<string>"))
    groups = F.concat(left, F.array_repeat(F.lit("0"), F.lit(8) - F.size(left) - F.size(right)), right)
    head = F.regexp_replace(F.array_join(F.slice(groups, 1, 3), ":"), r"\b0+(?=[0-9a-f])", "")
    short = F.concat(F.regexp_replace(head, r"(^|:)0(:0)*$", ""), F.lit("::"))
    return F.when(F.instr(plain, ":") > 0, short).otherwise(F.regexp_replace(plain, r"[0-9]+$", "0"))


def with_inet_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target``: the display form of address column ``source``.

    ``a.b.c.d/32``, or RFC 5952 IPv6 text with ``/128``; an address that
    already carries a prefix keeps it. Each step is its own projection over
    plain string functions, so the work stays in generated code and no step
    repeats another's: the IPv6 address is expanded to eight groups, leading
    zeros are dropped, and the first of the longest runs of two or more zero
    groups becomes '::'.
    """
    c = F.col
    t = f"_{target}"
    out = df.withColumn(f"{t}_a", F.lower(F.substring_index(c(source), "/", 1)))
    out = out.withColumn(f"{t}_p", F.when(F.instr(c(source), "/") > 0, F.substring_index(c(source), "/", -1))
                         .otherwise(F.lit("")))
    a = c(f"{t}_a")
    octets = [F.regexp_extract(a, r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$", i).cast("int") for i in range(1, 5)]
    v4_as_hex = F.concat(F.regexp_replace(a, r"[0-9.]+$", ""), F.lower(F.hex(octets[0] * 256 + octets[1])),
                         F.lit(":"), F.lower(F.hex(octets[2] * 256 + octets[3])))
    is_v6 = F.instr(a, ":") > 0
    out = out.withColumn(f"{t}_h", F.when(is_v6 & (F.instr(a, ".") > 0), v4_as_hex).when(is_v6, a))
    h = c(f"{t}_h")
    left, right = F.substring_index(h, "::", 1), F.substring_index(h, "::", -1)
    out = out.withColumn(f"{t}_m", F.when(F.instr(h, "::") > 0, F.lit(8) - _group_count(left) - _group_count(right)))
    m = c(f"{t}_m")
    zeros = F.substring(F.repeat(F.lit("0:"), m), 1, m * 2 - 1)
    expanded = F.concat_ws(":", F.when(left != "", left), zeros, F.when(right != "", right))
    full = F.when(m.isNotNull(), expanded).otherwise(h)
    out = out.withColumn(f"{t}_s", F.regexp_replace(full, r"(^|:)0+([0-9a-f])", "$1$2"))
    short = c(f"{t}_s")
    out = out.withColumn(f"{t}_w", F.concat(F.lit(":"), short, F.lit(":")))
    w = c(f"{t}_w")
    runs = [":" + ":".join(["0"] * k) + ":" for k in range(8, 1, -1)]
    out = out.withColumn(f"{t}_r", F.coalesce(*[F.when(F.instr(w, r) > 0, F.lit(r)) for r in runs]))
    r = c(f"{t}_r")
    at = F.instr(w, r)
    cut = F.concat(F.substring(w, 1, at - 1), F.lit("::"), F.substring(w, at + F.length(r), 1 << 30))
    out = out.withColumn(f"{t}_q", F.when(r.isNotNull(), cut).otherwise(w))
    q = c(f"{t}_q")
    no_head = F.when(q.startswith("::"), q).otherwise(F.substring(q, 2, 1 << 30))
    out = out.withColumn(f"{t}_n", no_head)
    n = c(f"{t}_n")
    text = F.when(n.endswith("::"), n).otherwise(F.regexp_replace(n, r":$", ""))
    # IPv4-mapped addresses keep the dotted form of their last 32 bits
    mapped_re = r"^0:0:0:0:0:ffff:([0-9a-f]+):([0-9a-f]+)$"
    hi = F.conv(F.regexp_extract(short, mapped_re, 1), 16, 10).cast("int")
    lo = F.conv(F.regexp_extract(short, mapped_re, 2), 16, 10).cast("int")
    dotted = F.concat_ws(".", (hi / 256).cast("int").cast("string"), (hi % 256).cast("string"),
                         (lo / 256).cast("int").cast("string"), (lo % 256).cast("string"))
    v6 = F.when(short.rlike(mapped_re), F.concat(F.lit("::ffff:"), dotted)).otherwise(text)
    shown = F.when(h.isNull(), a).otherwise(v6)
    prefix = F.when(c(f"{t}_p") != "", c(f"{t}_p")).when(h.isNull(), F.lit("32")).otherwise(F.lit("128"))
    result = F.when(c(source).isNotNull(), F.concat(shown, F.lit("/"), prefix))
    # The text leaves through a one-row generator: a later filter on it stays
    # above instead of being pushed down through the steps with every step
    # inlined into it (which multiplies the expression), while filters on the
    # other columns still pass beneath.
    keep = [x for x in df.columns if x != target]
    out = out.select(*keep, F.inline(F.array(F.struct(result.alias(target)))))
    return out
