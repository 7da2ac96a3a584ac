"""View lookups checked against a brute-force pandas computation on the smallest tables."""

import pandas as pd

from accesslake import catalog


def _tables(small):
    facts = pd.read_parquet(f"{small}/access_log.parquet")
    ents = pd.read_parquet(f"{small}/entities.parquet")
    return facts, ents


def _text(ents, kind):
    e = ents[ents.type == kind]
    return dict(zip(e.id, e.value))


def test_busiest_vhost_day_view(spark, small):
    facts, ents = _tables(small)
    vh = _text(ents, "virtual_host")
    facts = facts.assign(vh=facts.virtual_host.map(vh), day=facts.request_time.dt.date)
    counts = facts.dropna(subset=["vh"]).groupby("vh").size().reset_index(name="n")
    top = counts.sort_values(["n", "vh"], ascending=[False, True]).iloc[0].vh
    days = facts[facts.vh == top].groupby("day").size().reset_index(name="n")
    day = days.sort_values(["n", "day"], ascending=[False, True]).iloc[0].day
    want = facts[(facts.vh == top) & (facts.day == day)]
    got = catalog.busiest_vhost_day_view(spark, small).toPandas()
    assert len(got) == len(want) > 0
    assert set(got.virtual_host) == {top}
    assert sorted(got.path_id.tolist()) == sorted(want.path.tolist())


def test_view_by_path_matches_brute_force(spark, small):
    facts, ents = _tables(small)
    paths = _text(ents, "path")
    want = facts[facts.path.map(paths) == "/"]
    got = catalog.view_by_path(spark, small).toPandas()
    assert len(got) == len(want)
    assert sorted(got.request_time.tolist()) == sorted(want.request_time.tolist())


def test_view_keeps_every_fact_row(spark, small):
    facts, _ = _tables(small)
    got = catalog.access_log_view(spark, small)
    assert got.count() == len(facts)
    assert got.where("remoteip NOT LIKE '%/32' AND remoteip NOT LIKE '%/128'").count() == 0
