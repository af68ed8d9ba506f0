"""Test flattening and validation of JSON lines. All lines, including the corrupt ones, are synthetic."""

import json

from fleetloom.ingest.drift import with_undeclared_fields
from fleetloom.ingest.flatten import faulty_lines, flatten_events
from fleetloom.sources.inputs import EVENT_COLUMNS
from fleetloom.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.rows import event, json_line, make_period_event

CORRUPT_LINES = [
    '{"event":"upd',
    '{"event":"update"} x',
    '{"event":"update"},{"event":"create"}',
    '{"event":"update"}]}',
    '{"event":"update"}],"other":[1',
    '{"event":"update",}',
    "{'event':'update'}",
    '{"data":{"location":{"lat":NaN}}}',
    '{"data":{"location":{"lat":052.5}}}',
    '{"unknown":[1,,2]}',
    '{"unknown":"tab\there"}',
    '[{"event":"update"}]',
    '""',
    "null",
]
# Maps each line to its expected non-null columns.
WRONG_TYPE_LINES = {
    '{"on":"vehicle","data":{"id":17}}': {"on_entity": "vehicle", "id": "17"},
    '{"event":[1,"a"],"on":false}': {"event_name": '[1,"a"]', "on_entity": "false"},
    '{"at":-1.5}': {"created_at": "-1.5"},
    '{"data":{"location":{"lat":"52.5","lng":13}}}': {"location_lng": 13.0},
    '{"data":{"location":{"lat":"NaN","lng":true}}}': {},
    '{"data":{"location":"unknown","id":"x"}}': {"id": "x"},
    '{"data":{"location":{"lat":1,"lat":"2"}}}': {},
    '{"data":{"id":"x"},"data":""}': {},
}
VALID_LINES = {
    "{}": {},
    ' {"event" : "caf\\u00e9", "EVENT": 1, "data": null}\r': {"event_name": "café"},
    '{"data":{"id":"17"},"on":"true","at":"{"}': {
        "id": "17",
        "on_entity": "true",
        "created_at": "{",
    },
    '{"data":{"location":{"lat":"1","lat":2e0}}}': {"location_lat": 2.0},
    '{"data":{"id":"x"},"data":{"start":"y"}}': {"start_at": "y"},
    '{"data.id":"x","misfit":1}': {},
}


def make_lines_df(spark, lines):
    return create_literal_df(
        spark, [(line, line) for line in lines], "source string, line_text string"
    )


def test_events_round_trip_through_json(spark):
    events = [
        event("bus", 0.5, 52.123456789, -13.4),
        event('"\\\n😀', 1),
        make_period_event("p", 0, None),
        event(None, None),
    ]
    flattened_df = flatten_events(make_lines_df(spark, map(json_line, events))).drop(
        "source"
    )
    assert_same_rows(
        flattened_df, [tuple(row[column] for column in EVENT_COLUMNS) for row in events]
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    rows = flatten_events(
        make_lines_df(spark, ["", " ", *CORRUPT_LINES, *WRONG_TYPE_LINES, *VALID_LINES])
    ).collect()
    non_null_fields = {
        row.source: {name: row[name] for name in EVENT_COLUMNS if row[name] is not None}
        for row in rows
    }
    assert non_null_fields == WRONG_TYPE_LINES | VALID_LINES


def test_invalid_lines_are_tagged_with_reason(spark):
    invalid_df = faulty_lines(
        make_lines_df(
            spark, ["", " \t\r", *CORRUPT_LINES, *WRONG_TYPE_LINES, *VALID_LINES]
        )
    )
    expected = dict.fromkeys(CORRUPT_LINES, "corrupt") | dict.fromkeys(
        WRONG_TYPE_LINES, "wrong_type"
    )
    assert dict(collect_rows(invalid_df.select("line_text", "reason"))) == expected


def test_string_coercion_is_independent_of_other_fields(spark):
    expected_by_value = {"12345678.5": "12345678.5", "100.0": "100"}
    expected_by_value |= dict.fromkeys(
        ['{"b":1,"a":2}', '{"a":2, "b":1}'], '{"a":2,"b":1}'
    )
    expected_by_line = {
        f'{{"data":{{"id":{value},"location":{{"lat":{latitude}}}}}}}': text
        for value, text in expected_by_value.items()
        for latitude in ("52.5", '"52.5"')
    }
    assert (
        dict(
            collect_rows(
                flatten_events(make_lines_df(spark, expected_by_line)).select(
                    "source", "id"
                )
            )
        )
        == expected_by_line
    )


def test_undeclared_fields_are_preserved(spark):
    wide_document = {f"key{i}": i for i in range(501)}
    cases = [
        (
            {
                "data": {
                    "id": 7,
                    "location": {"lat": 1, "lng": None},
                    "start": {"inner": 1},
                }
            },
            {"data.start.inner": "1"},
        ),
        (
            {"data": {"battery": {"level": 80}, "tags": ["ramp"]}},
            {"data.battery.level": "80", "data.tags": '["ramp"]'},
        ),
        (
            {"data": {"battery": {"level": "low"}, "never": None}},
            {"data.battery.level": '"low"', "data.never": "null"},
        ),
        (
            {"data": {"fuel-level": 1, "größe": {}}},
            {"data.fuel-level": "1", "data.größe": "{}"},
        ),
        ({"data": {"a.b": 3, "a": {"b": 4}}}, {"data.`a.b`": "3", "data.a.b": "4"}),
        (
            {"_seq": 1, "id": "top", "Event": True, "": 0},
            {"_seq": "1", "id": '"top"', "Event": "true", "": "0"},
        ),
        ({"data": {"location": "unknown"}}, {"data.location": '"unknown"'}),
        ({"data": {"location": {"lat": "52.5"}}}, {"data.location.lat": '"52.5"'}),
        (
            {"a": {"b": {"c": {"d": {"e": {"f": {"g": 1}}}}}}},
            {"a.b.c.d.e.f": '{"g":1}'},
        ),
        (wide_document, {key: str(value) for key, value in wide_document.items()}),
    ]
    field_types = {"data.battery.level": "double", "data.tags": "array<string>"}
    rows = with_undeclared_fields(
        make_lines_df(spark, [json.dumps(document) for document, _ in cases]),
        field_types,
    ).collect()
    assert [row.extra_fields for row in rows] == [
        extra_fields for _, extra_fields in cases
    ]
    assert [(row.battery_level, row.tags) for row in rows[1:3]] == [
        (80.0, ["ramp"]),
        (None, None),
    ]
