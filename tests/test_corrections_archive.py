"""Jobs that repair or rebuild stored tables: late corrections, the trade archive and history resets."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import B, frame, records_df, trades_df
from tests.test_lateness import made_up_stream
from tickwise.operators import archive, arrival, history, windows
from tickwise.plans import jobs
from tickwise.streaming import history_loader

CLOCK = ["emitTime", "eventToEmitLatencyMs", "firstIngestToEmitLatencyMs", "lastIngestToEmitLatencyMs"]


def test_corrected_history_equals_the_complete_results(spark, tmp_path):
    t = trades_df(spark, made_up_stream())
    complete = windows.sliding_vwap(t).where(F.col("window_end_ms") + 3000 <= t.select(F.max("ts_ms")).scalar())
    streamed = arrival.streamed_vwap(t)
    changes = history.corrections(streamed, complete)
    assert {r.action for r in changes.collect()} >= {"replace"}
    path = str(tmp_path / "history")
    history.write_history(history.results_to_history(streamed), path)
    history.correct_history(changes, complete, path)
    stored = history.read_history(spark, path).drop(*CLOCK)
    wanted = history.results_to_history(complete).drop(*CLOCK)
    assert sorted(stored.collect()) == sorted(wanted.collect())


def made_up_records(spark):
    """Made-up frames: a replay, trades without an id, and records that are no trades."""
    trade = lambda i, **more: frame(**{"e": "trade", "s": "AAA", "t": i, "p": "1.5", "q": "2", "T": B + i, **more})
    return records_df(spark, [trade(1), trade(2), trade(0), None, trade(1), trade(0), "{", trade(2, s="BBB"), trade(2, e=None), trade(2, e=None)])


def test_archive_is_the_same_however_it_is_loaded(spark, tmp_path):
    records = made_up_records(spark)
    archive.archive_trades(records, str(tmp_path / "once"))
    for first, last in ((0, 3), (4, 6), (7, 9), (0, 9)):
        archive.archive_trades(records.where(F.col("offset").between(first, last)), str(tmp_path / "parts"))
    for read in (archive.read_archive, archive.read_set_aside):
        rows = [sorted(read(spark, str(tmp_path / name)).collect(), key=lambda r: r.offset) for name in ("once", "parts")]
        assert rows[0] == rows[1]
    assert [r.offset for r in sorted(archive.read_archive(spark, str(tmp_path / "parts")).collect(), key=lambda r: r.offset)] == [
        0, 1, 2, 5, 7, 8]
    assert {(r.offset, r.reason) for r in archive.read_set_aside(spark, str(tmp_path / "parts")).collect()} == {
        (3, "null_value"), (6, "json")}


def test_history_is_emptied_on_request_only(spark, tmp_path):
    tables, folder, topic = data_dir("sf0.001"), str(tmp_path / "history"), str(tmp_path / "topic")
    jobs.table(spark, tables, "result_records").write.parquet(topic)
    loaded = jobs.history_load(spark, tables)
    path = history.open_history(spark, folder)
    history_loader.store_batch(jobs.stored_history(spark, tables), path, "export")
    before = history_loader.loaded_history(spark, path).count()
    assert history_loader.refill_history(spark, topic, folder) == path
    assert history_loader.loaded_history(spark, path).count() == before + loaded.count()
    for _ in range(2):
        path = history_loader.refill_history(spark, topic, folder, reset=True)
        assert sorted(history_loader.loaded_history(spark, path).collect()) == sorted(loaded.collect())
    assert history.open_history(spark, folder) == path


def test_watermarked_stream_keeps_at_least_what_the_exact_one_keeps(spark):
    tables, key = data_dir("sf0.001"), ["symbol", "window_start_ms"]
    got = {(r.symbol, r.window_start_ms): r.trade_count for r in jobs.vwap_stream_watermarked(spark, tables, slice_s=300).collect()}
    t = jobs.parsed_trades(spark, tables)
    exact = arrival.streamed_vwap(t).select(*key, "trade_count").collect()
    complete = {(r.symbol, r.window_start_ms): r.trade_count for r in windows.sliding_vwap(t).collect()}
    assert len(got) >= len(exact) > 0
    assert all(r.trade_count <= got[r.symbol, r.window_start_ms] for r in exact)
    assert all(n <= complete[k] for k, n in got.items())


def test_five_minute_stream_obeys_its_settings(spark):
    tables = data_dir("sf0.001")
    got = jobs.vwap_stream_five_minutes(spark, tables)
    t = arrival.with_prior_max(jobs.parsed_trades(spark, tables))
    last = t.agg(F.max("ts_ms")).first()[0]
    ends = F.transform(F.sequence(F.lit(1), F.lit(5)), lambda k: (F.floor(F.col("ts_ms") / 60000) + k) * 60000)
    kept = t.withColumn("end", F.explode(ends)).where("prior_max_ms is null or prior_max_ms < end + 3000")
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    wanted = kept.where(F.col("end") + 3000 <= last).groupBy("symbol", F.col("end").alias("window_end_ms")).agg(
        F.count("*").alias("trade_count"), F.sum(F.when(priced, F.col("quantity"))).alias("qty_sum"),
        F.countDistinct(F.floor(F.col("ts_ms") / 1000)).cast("int").alias("sec_filled")).where("trade_count >= 3 and qty_sum >= 1")
    columns = ["symbol", "window_end_ms", "trade_count", "qty_sum", "sec_filled"]
    assert sorted(got.select(*columns).collect()) == sorted(wanted.select(*columns).collect())
    assert dict(got.dtypes)["vwap"] == "decimal(38,4)"
