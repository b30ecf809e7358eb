"""Tests for quadkey, distance and UTC calendar functions."""

from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorgrid.functions import calendar, tiles
from doorgrid.functions.sphere import distance_m, geocoded, valid_position
from doorgrid.operators.tiles import with_geometry
from tests.support import create_dataframe, rows

NAN = float("nan")


def values(spark, schema, records, column):
    return [
        row["v"]
        for row in rows(
            create_dataframe(spark, schema, records).select(column.alias("v"))
        )
    ]


@pytest.mark.parametrize(
    ("positions", "zoom", "keys"),
    [
        (
            [(45.0, -90.0), (45.0, 90.0), (-45.0, -90.0), (-45.0, 90.0)],
            1,
            ["0", "1", "2", "3"],
        ),
        ([(0.0, 0.0), (90.0, -180.0), (-90.0, 180.0)], 3, ["300", "000", "333"]),
        ([(40.7, -73.95)], 14, ["03201011031010"]),
        ([(-33.8688, 151.2093)], 10, ["3112301330"]),
        ([(None, 1.0), (1.0, None), (NAN, 1.0), (1.0, NAN)], 9, [None] * 4),
        ([(91.0, 1.0), (1.0, 181.0)], 9, [None, None]),
    ],
)
def test_known_quadkeys(spark, positions, zoom, keys):
    quadkey_col = tiles.quadkey("lat", "lon", zoom)
    assert values(spark, "lat double, lon double", positions, quadkey_col) == keys


def test_known_tile_geometry(spark):
    (tile,) = rows(
        with_geometry(create_dataframe(spark, "quadkey string", [("213",)])).drop(
            "quadkey"
        )
    )
    bounds = [-45, 0, -40.979898, -66.51326]
    centre = [-55.776573, -22.5]
    assert list(tile.values()) == pytest.approx([3, 5, *bounds, *centre])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123", min_size=1, max_size=23), min_size=20, max_size=60))
def test_tile_contains_its_centre(spark, keys):
    centres_df = create_dataframe(spark, "key string", zip(keys)).withColumns(
        tiles.tile_centre("key")
    )
    for row in rows(centres_df.withColumn("found", tiles.quadkey("lat", "lon"))):
        assert len(row["found"]) == 23 and row["found"].startswith(row["key"])


def test_truncate_valid_key_returns_null_for_short_or_malformed_quadkeys(spark):
    keys = [
        "0123",
        "01230",
        "012",
        "",
        None,
        "0124",
        " 0123",
        "0123\n",
        "0123x",
        "０１２３",
    ]
    actual = values(spark, "key string", zip(keys), tiles.truncate_valid_key("key", 4))
    assert actual == ["0123", "0123", *[None] * 8]


def test_known_distances(spark):
    expected_by_pair = {
        (0.0, 0.0, 0.0, 1.0): 111_195.08,
        (0.0, 179.9, 0.0, -179.9): 22_239.02,
        (0.0, 0.0, 0.0, 180.0): 20_015_114.44,
        (60.0, 0.0, 60.0, 1.0): 55_597.01,
        (60.0, 0.0, 60.6, 0.0): 66_717.05,
        (12.3, 45.6, 12.3, 45.6): 0,
        (None, 0.0, 0.0, 1.0): None,
    }
    actual = values(
        spark,
        "a double, b double, c double, d double",
        expected_by_pair,
        distance_m(*"abcd"),
    )
    assert actual == pytest.approx(list(expected_by_pair.values()), abs=0.01)


def test_origin_is_valid_but_not_geocoded(spark):
    positions = [(0.0, 0.0), (-0.0, 0.0), (0.0, 1.0), (None, 0.0), (NAN, 0.0)]
    assert values(spark, "lat double, lon double", positions, valid_position()) == [
        1,
        1,
        1,
        0,
        0,
    ]
    assert values(spark, "lat double, lon double", positions, geocoded()) == [
        0,
        0,
        1,
        0,
        0,
    ]


def test_calendar_functions_use_utc(spark):
    timestamps = [
        (datetime(2025, 10, 12, 23, 59, 59, 999999, timezone.utc),),
        (datetime(2025, 10, 13, tzinfo=timezone.utc),),
        (datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),),
    ]
    days = [date(2025, 10, 12), date(2025, 10, 13), date(1969, 12, 31)]
    week_starts = [date(2025, 10, 6), date(2025, 10, 13), date(1969, 12, 29)]
    assert values(spark, "t timestamp", timestamps, calendar.utc_day("t")) == days
    assert (
        values(spark, "t timestamp", timestamps, calendar.utc_week("t")) == week_starts
    )
    assert values(spark, "t timestamp", timestamps, calendar.utc_hour("t")) == [
        23,
        0,
        23,
    ]
