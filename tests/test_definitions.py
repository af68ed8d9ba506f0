"""Test that every query with a plain SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetloom.cli import discover_queries
from fleetloom.plain_sql import list_definition_names
from tests.compare import assert_matches_definition

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_definition_names()
}
FLEET_DATA_QUERIES = [
    "raw_hourly_load",
    "fct_event",
    "warehouse_tests",
    "vehicle_trips",
    "similar_routes",
]
EMPTY_TABLE_QUERIES = [
    "raw_first_load",
    "json_schema_drift",
    "fct_event_incremental",
    "fct_event_full_refresh",
    "retired_vehicle_erasure",
    "warehouse_tests",
    "stream_period_distance",
    "stream_silence_alerts",
]
SKEW_AWARE_QUERIES = [
    "fact_star_join",
    "fct_event",
    "vehicle_stops",
    "registration_sessions",
    "unregistered_positions",
    "operating_period_history",
]
CASES = [
    *((name, "odd_dir") for name in QUERIES),
    *((name, "medium_dir") for name in FLEET_DATA_QUERIES),
    *((name, "empty_dir") for name in EMPTY_TABLE_QUERIES),
]


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="class")
def checks(request, spark):
    """Yield a future per selected case. Cases run concurrently because a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, fixture_name): pool.submit(
                check, spark, name, request.getfixturevalue(fixture_name)
            )
            for name, fixture_name in (
                (case["name"], case["tables"]) for case in selected_cases
            )
        }


class TestAgainstDefinition:
    @pytest.mark.parametrize(("name", "tables"), CASES)
    def test_same_rows(self, checks, name, tables):
        checks[name, tables].result()


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_aware_plan_matches_definition(spark, odd_dir, hot_keys_everywhere, name):
    check(spark, name, odd_dir)
