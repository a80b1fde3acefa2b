"""Live relay publishing and a look into a stopped job, against direct computations."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import B
from tickwise.operators import trades, windows
from tickwise.plans import jobs
from tickwise.streaming import relay, vwap_stream


def published_by_hand(frames, retention_us):
    """frames: (frame_seq, received_at in µs, text), in order."""
    last, out = {}, []
    for seq, at, text in frames:
        try:
            is_trade = json.loads(text).get("e") == "trade"
        except (ValueError, AttributeError):
            is_trade = False
        if is_trade and text in last and at - last[text] <= retention_us:
            continue
        last[text] = at
        out.append((seq, text.encode()))
    return out


def test_relay_publishes_each_trade_once(spark, tmp_path):
    rnd = random.Random(3)
    # made-up frames: few different texts, so that many repeat within and beyond the retention
    texts = [json.dumps({"e": "trade", "s": "AAA", "t": k}) for k in range(60)] + ["ping", "", '{"e":"trade"', '{"id":1}']
    frames = [(k, B * 1000 + k * 1_700_000, rnd.choice(texts)) for k in range(900)]
    df = spark.createDataFrame(frames, "frame_seq long, at long, frame string").select(
        "frame_seq", F.lit("c").alias("connection"), F.timestamp_micros("at").alias("received_at"), "frame").persist()
    for _ in vwap_stream.replay_in_arrival_order(df, f"{tmp_path}/captured", 400, "received_at"):
        relay.run_relay(spark, f"{tmp_path}/captured", f"{tmp_path}/work", f"{tmp_path}/topic")
    got = relay.published_frames(spark, f"{tmp_path}/work").orderBy("frame_seq").collect()
    assert [(r.frame_seq, bytes(r.value)) for r in got] == published_by_hand(frames, 300_000_000)
    assert spark.read.parquet(f"{tmp_path}/topic").count() == len(got) < len(frames)


def test_relay_job_survives_its_stop(spark):
    frames = jobs.table(spark, data_dir("sf0.001"), "relay_frames").select(
        "frame_seq", F.unix_micros("received_at"), "frame").orderBy("frame_seq").collect()
    got = jobs.relay_publish_stream(spark, data_dir("sf0.001"), slice_s=120).orderBy("frame_seq").collect()
    assert [(r.frame_seq, bytes(r.value)) for r in got] == published_by_hand(map(tuple, frames), 300_000_000)


def test_open_windows_equal_direct_sums(spark):
    columns = ["symbol", "window_start_ms", "window_end_ms", "trade_count", "notional_sum", "qty_sum", "sec_filled",
               "event_min_ms", "event_max_ms"]
    parsed = trades.parse_trades(jobs.trade_topic(spark, data_dir("sf0.001")))
    latest = parsed.agg(F.max("ts_ms")).first()[0]
    wanted = windows.window_partials(windows.second_partials(parsed)).where(F.col("window_end_ms") + 3000 > latest)
    got = jobs.open_windows(spark, data_dir("sf0.001")).select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.select(*columns).collect())) != []
