"""Format reports and index levels on small inputs made for the tests."""

from __future__ import annotations

import pytest

from tests.helpers import B, records_df, trades_df
from tickwise.operators.formats import frame_format_report
from tickwise.operators.indices import index_levels


def test_keys_and_types_of_odd_frames(spark):
    frames = ['{"e":"trade","p":"5","q":5,"E":null,"x":{"a":1,"a":2}}', '{"e":"trade","p":5.5,"q":1e999,"y":[1],"p":7}',
              '{"e":7,"m":true}', "{}", "[1]", '{"e":"trade"} x', '{"e":"trade"', "null", None]
    got = {(r.event_type, r.json_key, r.value_type): (r.frames, r.share) for r in frame_format_report(records_df(spark, frames)).collect()}
    assert got == {
        ("trade", "e", "string"): (2, 1.0), ("trade", "p", "string"): (1, 0.5), ("trade", "p", "number"): (1, 0.5),
        ("trade", "q", "number"): (2, 1.0), ("trade", "E", "null"): (1, 0.5), ("trade", "x", "object"): (1, 0.5),
        ("trade", "y", "array"): (1, 0.5), (None, "e", "number"): (1, 0.5), (None, "m", "boolean"): (1, 0.5)}


def test_first_and_last_sighting(spark):
    rows = frame_format_report(records_df(spark, ['{"a":1}', '{"b":1}', '{"a":2}'])).orderBy("json_key").collect()
    assert [(r.last_seen - r.first_seen).total_seconds() for r in rows] == [0.002, 0.0]


def test_index_carries_the_last_value_of_silent_legs(spark):
    s, hour = B // 1000, 3600
    trades = trades_df(spark, [
        ("A", B, 10, 1, B), ("A", B + 1000, 20, 1, B), (" b", B + 2000, 5, 1, B),  # the index starts when both have traded
        ("a", B + 3000, 30, 1, B), ("A", B + 3500, 50, 1, B), ("B", B + 2 * hour * 1000, 10, 1, B),
        ("A", B // 1000, 9, 1, B), ("B", B + 4000, 9, 0, B), ("C", B, 1, 1, B)])
    listed = spark.createDataFrame([("I", "A"), ("I", "B "), ("I", "b"), ("I", None), ("I", "never"), ("J", "none")],
                                   "index_name string, symbol string")
    got = [tuple(r) for r in index_levels(trades, listed).orderBy("second").collect()]
    assert got == [("I", s + 2, 2, 1, 100.0), ("I", s + 3, 2, 1, pytest.approx(150)), ("I", s + 2 * hour, 2, 1, pytest.approx(200))]
