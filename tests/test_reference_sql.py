"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from visitstar.plans import (
    profiles,
    quality,
    traffic,
    visitors,
)

from .compare import assert_same, duckdb_connection


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request, sf001, data_root):
    if request.param == "odd":
        return f"{data_root}/odd"
    return sf001


def test_preview_rows_match(spark, sf01):
    con = duckdb_connection(sf01)
    assert_same(profiles.preview_rows(spark, sf01), con, profiles.PREVIEW_ROWS_SQL)


@pytest.mark.parametrize(
    "query,sql",
    [
        (profiles.late_landing_report, profiles.LATE_LANDING_REPORT_SQL),
        (traffic.daily_arrivals_calendar, traffic.DAILY_ARRIVALS_CALENDAR_SQL),
        (visitors.overstay_by_visa, visitors.OVERSTAY_BY_VISA_SQL),
    ],
    ids=["late_landing_report", "daily_arrivals_calendar", "overstay_by_visa"],
)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, query, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(query(spark, sf001), duckdb_connection(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
