"""Frame decoding: case-sensitive keys, coercions, event time and rejected records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import records_df
from tickwise.operators import results, trades

FRAMES = [
    '{"e":"trade","E":5,"s":"AAA","t":7,"p":"1.50","q":"2","T":9,"m":true,"M":false}',
    '{"s":"AAA","E":5}',
    '{"s":"AAA","E":5,"T":-1,"p":null,"x":1}',
    '{"s":"AAA","T":"9","p":1.5,"q":"1e-3"}',
    '{"s":"AAA","T":12.9,"t":"abc","m":2,"M":"yes"}',
    '{"s":"AAA","T":9,"p":"abc"}',
    '{"s":"AAA",',
    '{"T":9,"p":"1","q":"1"}',
    None,
    '[1,2]',
    '',
    '{"s":"AAA","T":9,"q":"12345678901"}',
    '{"s":"AAA","T":9,"q":"NaN"}',
]


def test_parse_cases(spark):
    recs = records_df(spark, FRAMES)
    got = {r["offset"]: r for r in trades.parse_trades(recs).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    r0 = got[0]
    assert (r0["event_type"], r0["event_time_ms"], r0["trade_id"], r0["trade_time_ms"]) == ("trade", 5, 7, 9)
    assert (r0["price"], r0["quantity"], r0["is_buyer_maker"], r0["ignore_flag"], r0["ts_ms"]) == (
        Decimal("1.5"), Decimal(2), True, False, 9)
    r1 = got[1]
    assert (r1["trade_id"], r1["trade_time_ms"], r1["price"], r1["quantity"], r1["ts_ms"]) == (0, 0, None, None, 5)
    assert (got[2]["price"], got[2]["ts_ms"]) == (None, 5)
    assert (got[3]["price"], got[3]["quantity"], got[3]["ts_ms"]) == (Decimal("1.5"), Decimal("0.001"), 9)
    r4 = got[4]
    assert (r4["ts_ms"], r4["trade_id"], r4["is_buyer_maker"], r4["ignore_flag"]) == (12, 0, True, False)


def test_bad_reasons(spark):
    recs = records_df(spark, FRAMES)
    bad = {r["offset"]: r["reason"] for r in trades.bad_trade_frames(recs).collect()}
    assert bad == {5: "decimal", 6: "json", 7: "no_symbol", 8: "null_value", 9: "json", 10: "json",
                   11: "decimal", 12: "decimal"}


def test_every_record_in_exactly_one_output(spark):
    recs = records_df(spark, FRAMES)
    good = {r["offset"] for r in trades.parse_trades(recs).collect()}
    bad = {r["offset"] for r in trades.bad_trade_frames(recs).collect()}
    assert not good & bad and good | bad == set(range(len(FRAMES)))


def test_dedup_keeps_first_arrival(spark):
    f = '{"e":"trade","s":"AAA","t":5,"p":"1","q":"1","T":1000}'
    g = '{"e":"trade","s":"AAA","t":0,"p":"1","q":"1","T":1000}'
    t = trades.parse_trades(records_df(spark, [f, f, g, g, f]))
    kept = trades.trade_dedup(t)
    assert sorted(r["offset"] for r in kept.collect()) == [0, 2, 3]
    assert trades.trade_dedup(kept).count() == kept.count()


def test_canonical_symbols(spark):
    t = trades.parse_trades(records_df(spark, ['{"s":" aaa ","T":1}', '{"s":"AAA","T":1}', '{"s":"  ","T":1}']))
    assert sorted(r["symbol"] for r in trades.normalize_symbols(t).collect()) == ["AAA", "AAA"]


def test_bad_records_are_counted_while_parsing(spark):
    from pyspark.sql import Observation
    obs = Observation("bad_frames")
    recs = records_df(spark, FRAMES)
    assert trades.parse_trades(recs, observe=obs).count() == 5
    got = obs.get
    assert got["records"] == len(FRAMES)
    assert got["bad"] == len(FRAMES) - 5


def test_malformed_frames(spark):
    """Frames invented for the test: each malformed one must be set aside."""
    good = '{"e":"trade","E":1,"s":"A","t":1,"p":1234567890.12345678,"q":"1.5","T":12.9999999,"m":true,"M":true}'
    bad = ["{'s':'A','p':'1'}", good + " junk", good + good, good + "," + good, "", "null", "[]", '{"s":"A"']
    records = records_df(spark, [good, *bad]).unionByName(records_df(spark, [None]).withColumn(
        "value", F.lit(bytearray(b'{"s":"\xff"}'))).withColumn("offset", F.lit(99).cast("long")))
    trade = trades.parse_trades(records).collect()
    assert [(str(t.price), t.trade_time_ms) for t in trade] == [("1234567890.12345670", 12)]
    assert {r.reason for r in trades.bad_trade_frames(records).collect()} == {"json"}
    assert trades.bad_trade_frames(records).count() == len(bad) + 1


def test_values_keep_their_json_type(spark):
    """Each value invented for the test as JSON, with the number, flag and decimal it must give."""
    cases = [
        ("true", 1, True, "bad"), ('"true"', 0, True, "bad"), ("false", 0, False, "bad"), ("null", 0, False, None),
        ("1", 1, True, "1"), ('"1"', 1, False, "1"), ("-2", -2, True, "-2"), ("0", 0, False, "0"), ('"yes"', 0, False, "bad"),
        ("2.5", 2, False, "2.5"), ('"2.5"', 2, False, "2.5"), ('"-1.5e2"', -150, False, "-150"), ("1e-3", 0, False, "0.001"),
        ("1234567.12345678499999999", 1234567, False, "1234567.12345679"),
        ('"1234567.12345678499999999"', 1234567, False, "1234567.12345678"),
        ("1234567890", 1234567890, True, "1234567890"), ("12345678901", 12345678901, True, "bad"),
        ("[1]", 0, False, "bad"), ('{"a":1}', 0, False, "bad"), ('""', 0, False, "bad"), ('"NaN"', 0, False, "bad"),
    ]
    frames = ['{"s":"A","t":%s,"m":%s}' % (v, v) for v, *_ in cases] + ['{"s":"A","q":%s}' % v for v, *_ in cases]
    records = records_df(spark, frames)
    got = {r.offset: r for r in trades.parse_trades(records).collect()}
    for k, (value, number, flag, decimal) in enumerate(cases):
        assert (got[k].trade_id, got[k].is_buyer_maker) == (number, flag), value
        priced = got.get(k + len(cases))
        found = "bad" if priced is None else priced.quantity
        assert found == (decimal if decimal in (None, "bad") else Decimal(decimal)), value


def test_malformed_results_are_broken(spark):
    """Result messages invented for the test."""
    values = ['{"symbol":"A","vwap":1.5}', '{"symbol":"A"} junk', "{'symbol':'A'}", '{"symbol":{"a":1}}', '{"symbol":5}',
              '{"symbol":"A","vwap":"1.5"}', "{}"]
    broken = {r.offset for r in results.broken_results(records_df(spark, values)).collect()}
    assert broken == {1, 2, 3, 4, 5}
