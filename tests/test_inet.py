"""Display form of stored client addresses (addresses made up for the tests, from documentation ranges)."""

from accesslake.functions.inet import with_inet_text


CASES = [
    ("10.0.0.1", "10.0.0.1/32"),
    ("10.0.0.0/8", "10.0.0.0/8"),
    ("2001:db8::1", "2001:db8::1/128"),
    ("2001:DB8:0:0:0:0:0:1", "2001:db8::1/128"),
    ("2001:db8:0:0:1:0:0:1", "2001:db8::1:0:0:1/128"),
    ("2001:0db8:0000:0000:0000:0000:0002:0001", "2001:db8::2:1/128"),
    ("2001:db8:0:1:1:1:1:1", "2001:db8:0:1:1:1:1:1/128"),
    ("0:0:0:0:0:0:0:1", "::1/128"),
    ("::", "::/128"),
    ("fe80::", "fe80::/128"),
    ("::ffff:1.2.3.4", "::ffff:1.2.3.4/128"),
    ("2001:db8:6dbd::5c21", "2001:db8:6dbd::5c21/128"),
    ("2001:db8::/32", "2001:db8::/32"),
    ("1:0:0:2:0:0:0:3", "1:0:0:2::3/128"),
    ("1:0:0:0:2:0:0:3", "1::2:0:0:3/128"),
    ("0:0:1:0:0:0:0:0", "0:0:1::/128"),
]


def test_inet_text(spark):
    df = spark.createDataFrame(CASES + [(None, None)], "a string, want string")
    got = with_inet_text(df, "a", "t").collect()
    assert [(r["a"], r["t"]) for r in got] == [(r["a"], r["want"]) for r in got]
