"""Queries compared with DuckDB SQL over the same tables."""

import pytest

from accesslake import catalog
from helpers import assert_same, duck, reference

SQL_QUERIES = [
    "read_log_lines",
    "dictionary_sizes",
    "find_entity",
    "status_class_by_day",
    "requests_by_method_protocol",
    "daily_requests_by_vhost",
    "top_paths_by_vhost",
    "top_referrers_by_vhost",
    "bytes_by_content_type",
    "error_paths",
    "client_activity_by_day",
    "hourly_requests_by_vhost",
    "host_traffic_by_day",
    "audit_not_null",
    "audit_references",
    "expired_facts",
    "purge_plan",
    "agent_type_traffic",
]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(getattr(catalog, name)(spark, path), reference(path, name))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_validate_lines_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = catalog.validate_lines(spark, path).select("line_no", "error")
    assert_same(got, reference(path, "validate_lines"))


def _classified_reference(path):
    """Outcome of every delivered line, from the DuckDB validate formulation."""
    lines = duck(path).sql(
        "SELECT DISTINCT ON (line_no) * FROM log_lines WHERE regexp_matches(line, '\\S')").df()
    valid = reference(path, "validate_lines")
    merged = lines.merge(valid, on="line_no", how="left")
    merged["outcome"] = "unparsable"
    merged.loc[merged.insertable.eq(True), "outcome"] = "stored"
    merged.loc[merged.insertable.eq(False), "outcome"] = "uninsertable"
    return merged


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_reject_and_file_counts_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    ref = _classified_reference(path)
    bad = ref[ref.outcome == "unparsable"].sort_values(["received_at", "line_no"])
    want_unparsable = bad.groupby("line").agg(
        occurrences=("line_no", "size"), first_host=("host", "first"), first_received_at=("received_at", "first"),
        last_host=("host", "last"), last_received_at=("received_at", "last")).reset_index()
    assert_same(catalog.unparsable_lines(spark, path), want_unparsable)
    refused = ref[ref.outcome == "uninsertable"].sort_values(["received_at", "line_no"])
    want_uninsertable = refused.groupby("line").agg(
        error=("error", "first"), occurrences=("line_no", "size"), first_host=("host", "first"),
        first_received_at=("received_at", "first")).reset_index()
    assert_same(catalog.uninsertable_lines(spark, path), want_uninsertable)
    per_file = ref.groupby("source_file").agg(
        lines_read=("line_no", "size"),
        stored=("outcome", lambda s: int((s == "stored").sum())),
        unparsable=("outcome", lambda s: int((s == "unparsable").sum())),
        uninsertable=("outcome", lambda s: int((s == "uninsertable").sum()))).reset_index()
    assert_same(catalog.ingest_counts_by_file(spark, path), per_file)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_reject_rates_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    ref = _classified_reference(path)
    ref["received_date"] = ref.received_at.dt.normalize()
    want = ref.groupby(["host", "received_date"]).agg(
        lines=("line_no", "size"),
        unparsable=("outcome", lambda s: int((s == "unparsable").sum())),
        uninsertable=("outcome", lambda s: int((s == "uninsertable").sum()))).reset_index()
    want["reject_share"] = (want.unparsable + want.uninsertable) / want.lines
    assert_same(catalog.reject_rates_by_host_day(spark, path), want)
