"""Field rules of the line grammar, checked on small lines made up for the tests."""

import pytest
from pyspark.sql import functions as F

from accesslake.functions.parse import decode_escapes
from accesslake.operators.classify import classify
from helpers import lines_frame

BS = "\\"


def line(path='"/p"', query='""', ref='"-"', agent='"UA/1"', ctype='"text/html"', method="GET",
         ip="10.0.0.1", proto="HTTP/1.1", status="200", size="10", dur="99", t="1770000000000000",
         vhost="vh.example"):
    return f"{vhost} {ip} {t} {method} {path} {query} {proto} {status} {size} {dur} {ref} {agent} {ctype}"


_CACHE = {}


def classify_one(spark, text):
    """Classification of ``text``; all texts of this module are classified in one job."""
    if text not in _CACHE:
        texts = sorted(set(ALL_TEXTS) | {text})
        rows = classify(lines_frame(spark, texts)).collect()
        _CACHE.update({r["line"]: r for r in rows})
    return _CACHE[text]


@pytest.mark.parametrize("body,expected", [
    ("", b""),
    ("plain text", b"plain text"),
    (BS + "x41", b"A"),
    (BS + "x4141", b"A41"),
    (BS + "x7", b"\x07"),
    (BS + "xd7" + BS + "x7f", b"\xd7\x7f"),
    (BS + "b" + BS + "f" + BS + "n" + BS + "r" + BS + "t" + BS + "v", b"\x08\x0c\x0a\x0d\x09\x0b"),
    (BS + '"quoted' + BS + '"', b'"quoted"'),
    (BS + BS + "server" + BS + BS, b"\\server\\"),
    ("café " + BS + "x00", "café ".encode() + b"\x00"),
    ("/a" + BS + "x2Fb", b"/a/b"),
])
def test_decode_escapes(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string")
    assert bytes(df.select(decode_escapes(F.col("b")).alias("d")).first()["d"]) == expected


@pytest.mark.parametrize("path", ['"/ok"', '""', '"-"', '"/a' + BS + '"b"', '"' + BS + 'x41"', '"sp ace"'])
def test_quoted_path_parses(spark, path):
    assert classify_one(spark, line(path=path))["parse_ok"]


@pytest.mark.parametrize("path", ["/unquoted", "-", '"/bad' + BS + 'q"', '"/open', '"' + BS + 'x"', '"/a"b"'])
def test_bad_quoted_path_fails(spark, path):
    assert not classify_one(spark, line(path=path))["parse_ok"]


@pytest.mark.parametrize("query,expected", [
    ('""', None),
    ('"?"', b""),
    ('"?a=1&b=2"', b"a=1&b=2"),
    ('"?q=' + BS + '"x' + BS + '""', b'q="x"'),
    ('"??"', b"?"),
])
def test_query_string(spark, query, expected):
    r = classify_one(spark, line(query=query))
    assert r["parse_ok"]
    assert (None if r["query_string"] is None else bytes(r["query_string"])) == expected


@pytest.mark.parametrize("query", ['"-"', '"."', '"a=1"', "?a=1", '" ?a"'])
def test_bad_query_string_fails(spark, query):
    assert not classify_one(spark, line(query=query))["parse_ok"]


@pytest.mark.parametrize("ref,expected", [('"-"', None), ('""', b""), ('"--"', b"--"),
                                          ('"' + BS + 'x2D"', b"-"), ('"https://r.example/"', b"https://r.example/")])
def test_clf_fields(spark, ref, expected):
    r = classify_one(spark, line(ref=ref, agent=ref, ctype=ref))
    for c in ("referrer", "user_agent", "content_type"):
        assert (None if r[c] is None else bytes(r[c])) == expected


def test_path_dash_is_text(spark):
    assert bytes(classify_one(spark, line(path='"-"'))["path"]) == b"-"


@pytest.mark.parametrize("text", [
    "",
    "garbage",
    "UNPARSABLE LINE",
    line(method="get"),
    line(status="65536"),
    line(status="99999999999"),
    line(t="1" * 21),
    line(size="18446744073709551616"),
    line(dur="18446744073709551616"),
    line(ip=""),
    line().rsplit(" ", 1)[0],
])
def test_unparsable(spark, text):
    assert not classify_one(spark, text)["parse_ok"]


@pytest.mark.parametrize("text", [
    line() + " trailing text",
    "   " + line(),
    line().replace(" ", "\t"),
    line().replace(" ", "   "),
    line(dur="7361204168"),
    line(status="65535"),
    line(t="18446744073709551615"),
    line(ip="2001:db8::1"),
    line(path='"/x' + BS + '"y"', query='"?a=' + BS + '"b"'),
    "vh.example 10.0.0.1 1770000000000000GET\"/p\"\"\"HTTP/1.1 200 1 2\"-\"\"UA\"\"t\"",
])
def test_parsable(spark, text):
    assert classify_one(spark, text)["parse_ok"]


def test_long_path_parses(spark):
    # made up for the test: a path of 300,000 characters
    r = classify_one(spark, line(path='"/' + "a" * 300_000 + '"'))
    assert r["parse_ok"] and len(bytes(r["path"])) == 300_001


def test_separator_inside_a_field_takes_the_slow_path(spark):
    r = classify_one(spark, line(agent='"UA\u0001x"'))
    assert r["parse_ok"] and bytes(r["user_agent"]) == "UA\u0001x".encode()


def test_numbers_keep_full_width(spark):
    r = classify_one(spark, line(dur="7361204168", t="18446744073709551615"))
    assert int(r["duration_us"]) == 7361204168
    assert int(r["request_time_us"]) == 18446744073709551615


@pytest.mark.parametrize("text,error", [
    (line(), None),
    (line(path='"/' + BS + 'xd7' + BS + 'x7f"'), "invalid_text"),
    (line(agent='"' + BS + 'x00"'), "invalid_text"),
    (line(ip="10.0.0.999"), "invalid_ip"),
    (line(ip="fe80::zz"), "invalid_ip"),
    (line(ip="localhost"), "invalid_ip"),
    (line(ip="10.0.0.1/24"), None),
    (line(ip="::ffff:1.2.3.4"), None),
    (line(ip="2001:db8::1/64"), None),
    (line(ip="1:2:3:4:5:6:7:8:9"), "invalid_ip"),
    (line(t="9223372036854775808"), "time_out_of_range"),
    (line(method="BREW"), "invalid_method"),
    (line(method="CAUSEINSERTFAIL"), "invalid_method"),
    (line(proto="HTTP/3.0"), "invalid_protocol"),
    (line(proto="HTTPS/3.0"), None),
    (line(status="32768"), "status_out_of_range"),
    (line(size="9223372036854775808"), "size_out_of_range"),
    (line(dur="9223372036854775808"), "duration_out_of_range"),
    (line(ip="10.0.0.999", method="BREW"), "invalid_ip"),
    (line(path='"' + BS + 'xff"', method="BREW"), "invalid_text"),
])
def test_first_reject_code(spark, text, error):
    r = classify_one(spark, text)
    assert r["parse_ok"]
    assert r["error"] == error


def _texts():
    out = [line(path=p) for p in ('"/ok"', '""', '"-"', '"/a' + BS + '"b"', '"' + BS + 'x41"', '"sp ace"')]
    out += [line(path=p) for p in ("/unquoted", "-", '"/bad' + BS + 'q"', '"/open', '"' + BS + 'x"', '"/a"b"')]
    out += [line(query=q) for q in ('""', '"?"', '"?a=1&b=2"', '"?q=' + BS + '"x' + BS + '""', '"??"',
                                    '"-"', '"."', '"a=1"', "?a=1", '" ?a"')]
    out += [line(ref=r, agent=r, ctype=r) for r in ('"-"', '""', '"--"', '"' + BS + 'x2D"', '"https://r.example/"')]
    for mark in (test_unparsable, test_parsable, test_first_reject_code):
        for p in mark.pytestmark:
            for v in p.args[1]:
                out.append(v[0] if isinstance(v, tuple) else v)
    return out


ALL_TEXTS = _texts()
