"""Jobs whose clock columns vary or that only combine others, held against what must be true of their rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import arrival, history, trades, windows
from tickwise.plans import jobs
from tickwise.streaming.vwap_stream import clock_free

ODD = "odd"
HISTORY_CLOCK = ["emitTime", "eventToEmitLatencyMs", "firstIngestToEmitLatencyMs", "lastIngestToEmitLatencyMs"]


def same(a, b):
    return not a.exceptAll(b).head(1) and not b.exceptAll(a).head(1)


def test_topic_is_read_unchanged(spark):
    tables = data_dir(ODD)
    stored = jobs.table(spark, tables, "trade_frames").select("key", "value", "topic", "partition", "offset", "timestamp")
    assert same(jobs.read_trade_topic(spark, tables).select(*stored.columns), stored)


def test_gates_only_leave_out_thin_windows(spark):
    tables = data_dir(ODD)
    every = clock_free(jobs.sliding_vwap(spark, tables)).where("trade_count >= 3 and qty_sum >= 1")
    assert same(clock_free(jobs.gated_vwap(spark, tables)), every) and every.head(1)


def test_dedup_and_spelling_change_the_input_only(spark):
    tables = data_dir(ODD)
    t = jobs.parsed_trades(spark, tables)
    once = jobs.table(spark, tables, "trade_frames").select("partition", "offset").join(
        trades.trade_dedup(t), ["partition", "offset"])
    assert same(clock_free(jobs.sliding_vwap_dedup(spark, tables)), clock_free(windows.sliding_vwap(once)))
    counts = jobs.sliding_vwap_dedup(spark, tables).agg(F.sum("trade_count")).first()[0]
    assert 0 < counts < jobs.sliding_vwap(spark, tables).agg(F.sum("trade_count")).first()[0]
    spelled = jobs.normalized_symbol_vwap(spark, tables)
    symbols = {r.symbol for r in spelled.select("symbol").distinct().collect()}
    assert symbols == {r.symbol.strip().upper() for r in t.select("symbol").distinct().collect() if r.symbol.strip()}
    assert not [s for s in symbols if s != s.strip().upper()]


def test_on_time_results_are_part_of_all_results(spark):
    tables, key = data_dir(ODD), ["symbol", "window_start_ms"]
    on_time = jobs.sliding_vwap_on_time(spark, tables).select(*key, "trade_count")
    phases = arrival.with_prior_max(jobs.parsed_trades(spark, tables)).withColumn("end", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(10)), lambda k: (F.floor(F.col("ts_ms") / 1000) + k) * 1000)))
    counted = phases.where("prior_max_ms is null or prior_max_ms < end + 2000").groupBy(
        "symbol", (F.col("end") - 10000).alias("window_start_ms")).agg(F.count("*").alias("wanted"))
    both = on_time.join(counted, key, "left")
    assert on_time.head(1) and not both.where("wanted is null or wanted <> trade_count").head(1)


def test_relayed_frames_give_the_same_results_as_the_capture(spark):
    tables = data_dir(ODD)
    frames = jobs.table(spark, tables, "relay_frames").select(
        F.lit(0).alias("partition"), F.col("frame_seq").alias("offset"), F.col("received_at").alias("timestamp"),
        F.col("frame").cast("binary").alias("value"))
    assert same(clock_free(jobs.relay_vwap(spark, tables)), clock_free(windows.sliding_vwap(trades.parse_trades(frames))))


def test_backfilled_and_streamed_history_hold_the_computed_results(spark):
    tables = data_dir("sf0.001")
    wanted = history.results_to_history(jobs.sliding_vwap(spark, tables)).drop(*HISTORY_CLOCK)
    assert same(jobs.history_backfill(spark, tables).drop(*HISTORY_CLOCK), wanted)
    streamed = history.results_to_history(arrival.streamed_vwap(jobs.parsed_trades(spark, tables))).drop(*HISTORY_CLOCK)
    assert same(jobs.trades_to_history_stream(spark, tables, slice_s=300).drop(*HISTORY_CLOCK), streamed)
