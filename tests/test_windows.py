"""Window aggregation on hand-built trades: bounds, weighting, gates, rounding and latencies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import B, trades_df
from tickwise.operators import windows

# Made-up trades exercising window edges, unpriced trades, zero and negative volume.
ROWS = [
    ("AAA", B + 100, 100, 1, B + 150),
    ("AAA", B + 900, 102, 3, B + 950),
    ("AAA", B + 2500, None, 5, B + 2550),
    ("AAA", B + 9999, 110, 1, B + 10040),
    ("AAA", B + 10000, 120, 2, B + 10050),
    ("BBB", B + 500, 50, 0, 0),
    ("CCC", B + 500, "1.00000000", 1, B + 550),
    ("CCC", B + 600, "1.00000001", 1, B + 650),
    ("DDD", B + 500, 10, -1, B + 550),
]


def by_key(df):
    return {(r["symbol"], (r["window_end_ms"] - B) // 1000): r for r in df.collect()}


def test_golden_windows(spark):
    rows = by_key(windows.sliding_vwap(trades_df(spark, ROWS), clock=F.lit(B + 12000)))
    assert len(rows) == 40
    a10 = rows[("AAA", 10)]
    assert (a10["trade_count"], a10["qty_sum"], a10["vwap"], a10["sec_filled"]) == (4, Decimal(5), Decimal("103.20000000"), 3)
    assert (a10["event_min_ms"], a10["event_max_ms"]) == (B + 100, B + 9999)
    assert (a10["event_latency_ms"], a10["first_ingest_latency_ms"], a10["last_ingest_latency_ms"]) == (2001, 11850, 1960)
    assert rows[("AAA", 11)]["vwap"] == Decimal("116.66666667")
    assert rows[("AAA", 20)]["trade_count"] == 1
    assert rows[("AAA", 5)]["sec_filled"] == 2
    bbb = rows[("BBB", 3)]
    assert bbb["vwap"] is None and bbb["first_ingest_latency_ms"] == -1 and bbb["last_ingest_latency_ms"] == -1
    assert rows[("CCC", 1)]["vwap"] == Decimal("1.00000001")
    assert not any(k[0] == "DDD" for k in rows)


def test_gates(spark):
    t = trades_df(spark, ROWS)
    thin = by_key(windows.sliding_vwap(t, min_trades=3))
    assert sorted(k[1] for k in thin) == list(range(3, 13)) and {k[0] for k in thin} == {"AAA"}
    volume = by_key(windows.sliding_vwap(t, min_volume=4))
    assert sorted(k[1] for k in volume) == list(range(1, 11))


def test_single_rounding_at_scale_2(spark):
    # Made-up prices averaging 1.004999999: one rounding gives 1.00, two would give 1.01.
    t = trades_df(spark, [("X", B, "1.005", 9, B), ("X", B + 1, "1.00499999", 1, B)])
    got = {r["vwap"] for r in windows.sliding_vwap(t, scale=2).collect()}
    assert got == {Decimal("1.00")}
    neg = trades_df(spark, [("X", B, "-1.005", 9, B), ("X", B + 1, "-1.00499999", 1, B)])
    assert {r["vwap"] for r in windows.sliding_vwap(neg, scale=2).collect()} == {Decimal("-1.00")}


def test_partials_merge_to_whole(spark):
    t = trades_df(spark, [(r[0], r[1], r[2], r[3], r[4], i % 3, i) for i, r in enumerate(ROWS)])
    per_second = windows.second_partials(t, keys=["partition"])
    parts = windows.window_partials(per_second, keys=["partition"], with_secs=True)
    merged = windows.merge_partials(parts)
    whole = windows.sliding_vwap(t)
    cols = ["symbol", "window_start_ms", "trade_count", "qty_sum", "vwap", "sec_filled", "event_min_ms", "event_max_ms"]
    assert sorted(merged.select(*cols).collect()) == sorted(whole.select(*cols).collect())


def test_counts_add_up_to_ten_per_trade(spark):
    t = trades_df(spark, [r for r in ROWS if r[0] != "DDD"])
    total = windows.sliding_vwap(t).agg(F.sum("trade_count")).first()[0]
    assert total == 10 * 8
