"""Load and probe reports against plain versions that look at every moment."""

import datetime as dt
import random
from collections import defaultdict

from accesslake import catalog
from accesslake.operators import load

DAY = dt.datetime(2026, 3, 1)
LAST = dt.datetime(9999, 12, 31, 23, 59, 59)


def plain_peaks(requests):
    found = {}
    for host in {r[0] for r in requests}:
        spans = [(t, t + dt.timedelta(microseconds=max(d, 1)) if d < 10**15 else None) for h, t, d in requests if h == host]
        for day in {t.date() for t, _ in spans}:
            midnight = dt.datetime.combine(day, dt.time())
            moments = sorted({midnight} | {t for t, _ in spans if t.date() == day})
            loads = [sum(a <= m and (b is None or m < b) for a, b in spans) for m in moments]
            found[host, day] = (sum(t.date() == day for t, _ in spans), max(loads), moments[loads.index(max(loads))])
    return found


def plain_probes(requests, window, least):
    found = {}
    for ip in {r[0] for r in requests}:
        failing = [(t, (v, p)) for i, v, p, s, t in requests if i == ip and 400 <= s <= 499]
        counts = {t: len({x for u, x in failing if t - window < u <= t}) for t, _ in failing}
        if any(n >= least for n in counts.values()):
            found[ip] = (min(t for t, n in counts.items() if n >= least), max(counts.values()))
    return found


def peaks_of(df):
    return {(r["host"], r["request_date"]): (r["started"], r["peak_requests"], r["peak_at"]) for r in df.collect()}


def probes_of(df):
    return {r["remoteip"]: (r["detected_at"], r["peak_paths"]) for r in df.collect()}


def test_peak_load(spark):
    rng = random.Random(7)
    second = dt.timedelta(seconds=1)
    requests = [(rng.choice("aaab"), DAY + rng.randrange(4 * 86400) * second, rng.choice([0, 1, 10**6, 10**9, 2 * 10**11])) for _ in range(300)]
    # ends where another begins, runs over midnight, starts at midnight, outlives the last representable time
    requests += [("c", DAY, 10**6), ("c", DAY + second, 5), ("c", DAY - second, 2 * 10**6), ("d", DAY, 2**63 - 1), ("d", DAY + 90000 * second, 0),
                 ("e", LAST, 10**9), ("e", dt.datetime(1969, 12, 31, 23, 59, 59), 3 * 10**6), ("e", dt.datetime(1970, 1, 1), 1)]
    rows = spark.createDataFrame(requests, "host string, request_time timestamp_ntz, duration_us bigint")
    far = [r for r in requests if r[1] != LAST]
    want = plain_peaks(far) | {("e", LAST.date()): (1, 1, LAST)}
    assert peaks_of(load.peak_load(load.request_changes(rows))) == want
    assert load.peak_load(load.request_changes(rows.limit(0))).count() == 0


def test_probing_clients(spark):
    rng = random.Random(3)
    requests = [(rng.choice(["10.0.0.1", "10.0.0.2", "::1"]), rng.choice([None, "a", "b"]), rng.choice(["/", "/x", "/y", "/z"]),
                 rng.choice([200, 399, 400, 404, 499, 500]), DAY + dt.timedelta(minutes=rng.randrange(600))) for _ in range(400)]
    rows = spark.createDataFrame(requests, "remoteip string, virtual_host string, path string, status smallint, request_time timestamp_ntz")
    for minutes, least in [(10, 2), (7, 3), (60, 5), (1, 1), (1440, 12)]:
        window = dt.timedelta(minutes=minutes)
        assert probes_of(load.probing_clients(load.probe_changes(rows, window), least)) == plain_probes(requests, window, least)


def test_reports_on_whole_tables(spark, small, odd):
    for folder in (small, odd):
        typed = [tuple(r) for r in catalog._stored_requests(
            spark, folder, "host", "request_time", "duration_us", "remoteip", "virtual_host", "path", "status").collect()]
        got = peaks_of(catalog.peak_load_by_host(spark, folder))
        started = defaultdict(int)
        for _, host, time, *_ in typed:
            started[host, time.date()] += 1
        assert {k: v[0] for k, v in got.items()} == started
        assert min(v[1] for v in got.values()) >= 1
        probes = [(ip, v, p, s, t) for _, _, t, _, ip, v, p, s in typed]
        assert probes_of(catalog.slow_probing_clients(spark, folder)) == plain_probes(probes, dt.timedelta(hours=24), 3)
