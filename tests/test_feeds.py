"""Streaming VWAP over two feeds: what must be covered, and that a silent feed holds nothing back."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.test_lateness import made_up_stream, timed_records
from tickwise.streaming import feeds, vwap_stream


def test_two_feeds_and_one_falls_silent(spark, tmp_path):
    # Made-up trades: the relay runs 20 s behind, and stops a third of the way.
    direct = made_up_stream(seed=5, n=800)
    relayed = [(s, ts, p, q, ing + 20_000, part, off) for s, ts, p, q, ing, part, off in made_up_stream(seed=6, n=250)]
    frames = timed_records(spark, relayed).select(
        F.col("offset").alias("frame_seq"), F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("frame"))
    both = feeds.as_topic(timed_records(spark, direct), frames).persist()
    topic, work = f"{tmp_path}/feeds", f"{tmp_path}/work"
    emitted_before_silence_ends = 0
    for _ in vwap_stream.replay_in_arrival_order(both, topic, 10):
        feeds.run_feeds(spark, topic, work, f"{tmp_path}/results")
        emitted_before_silence_ends = vwap_stream.emitted_results(spark, work).agg(F.max("window_end_ms")).first()[0]
    feeds.silence(both).write.mode("append").parquet(topic)
    feeds.run_feeds(spark, topic, work, f"{tmp_path}/results")

    arrivals = sorted([(r[4], 0, r[5], r[6], r) for r in direct] + [(r[4], 1, 0, r[6], r) for r in relayed], key=lambda a: a[:4])
    high, last, mark = {}, {}, None
    windows, kept = defaultdict(list), defaultdict(int)
    for at, feed, _, _, (symbol, ts, price, quantity, *_) in arrivals:
        live = [high[f] for f in high if at - last[f] <= 30_000]
        if live:
            mark = min(live) if mark is None else max(mark, min(live))
        for k in range(10):
            end = (ts // 1000 - k + 10) * 1000
            windows[symbol, end].append((price, quantity))
            kept[symbol, end] += mark is None or mark < end + 3000
        high[feed], last[feed] = max(ts, high.get(feed, ts)), at
    got = {(r.symbol, r.window_end_ms): r for r in vwap_stream.emitted_results(spark, work).collect()}
    assert emitted_before_silence_ends > max(r[1] for r in relayed) + 30_000
    for key, trades in windows.items():
        if key in got:
            first = trades[:got[key].trade_count]
            volume = sum((q for p, q in first if p is not None), Decimal(0))
            assert got[key].trade_count >= kept[key] and got[key].qty_sum == volume, key
        elif kept[key] and key[1] + 3000 <= max(high.values()):
            assert sum((q for p, q in trades[:kept[key]] if p is not None), Decimal(0)) < 0, key
    assert len(got) > 100 and got.keys() <= windows.keys()
