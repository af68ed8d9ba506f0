"""Tests for operating period distances, using synthetic tracks of known length along a meridian."""

import pytest
from fleetloom.periods.revisions import PeriodHistory
from fleetloom.warehouse.staging import stage_events
from tests.compare import assert_same_rows
from tests.rows import KM_PER_DEGREE, at, event, make_period_event, make_raw_df


def make_driving_events(vehicle_id: str, km_by_second: dict, **overrides) -> list[dict]:
    return [
        event(vehicle_id, second, km / KM_PER_DEGREE, 0.0, **overrides)
        for second, km in km_by_second.items()
    ]


@pytest.fixture
def staged(spark):
    events = [
        make_period_event("morning", 0, 50, announced=-2000),
        make_period_event("morning", 100, 4000),
        make_period_event("open", 3900, None),
        make_period_event("backwards", 4000, 100),
        *make_driving_events("bus", {0: 0, 100: 1, 200: 3, 3900: 6, 4000: 10}) * 2,
        *make_driving_events("van", {150: 20}),
        *make_driving_events("bus", {110: 0, 120: 500}, organization_id="elsewhere"),
    ]
    return stage_events(make_raw_df(spark, events))


def test_late_arriving_revision_splits_existing_version(spark, tmp_path):
    history = PeriodHistory(spark, str(tmp_path))
    history.merge(
        stage_events(
            make_raw_df(
                spark,
                [
                    make_period_event("p", 0, 10, announced=1),
                    make_period_event("p", 0, 10, announced=3),
                ],
            )
        ),
        1,
    )
    for batch_id in (2, 2, 3):
        history.merge(
            stage_events(
                make_raw_df(spark, [make_period_event("p", 0, None, announced=2)])
            ),
            batch_id,
        )
    assert_same_rows(
        history.read().select("version_no", "period_finish", "valid_from", "valid_to"),
        [(1, at(10), at(1), at(2)), (2, None, at(2), at(3)), (3, at(10), at(3), None)],
    )
