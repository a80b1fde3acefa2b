"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the captured inputs as Parquet: ``trade_frames`` (the
raw trade topic), ``relay_frames`` (the relay's capture), ``result_records``
(the result topic) and ``vwap_history`` (an export of the history table).
Jobs that write (topics, history tables, checkpoints) do so in a fresh
folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import floor_to
from tickwise.operators import (analytics, archive, arrival, catalog, charts, downsampling, formats, history, indices, models,
                                quality, ranges, results, summaries, trades, windows)
from tickwise.session import materialize, run_folder
from tickwise.sources.topic import read_topic, write_topic
from tickwise.streaming import feeds, history_loader, relay, revisions, vwap_stream


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A captured input table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trade_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trade topic captured in ``tables_dir``."""
    return read_topic(spark, f"{tables_dir.rstrip('/')}/trade_frames.parquet")


def result_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result topic captured in ``tables_dir``."""
    return read_topic(spark, f"{tables_dir.rstrip('/')}/result_records.parquet")


def parsed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades decoded from the raw trade topic."""
    return trades.parse_trades(trade_topic(spark, tables_dir))


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported history table."""
    return table(spark, tables_dir, "vwap_history").select(*history.HISTORY_COLUMNS)


def topic_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows derived from the result topic, as the loader stores them."""
    return history.history_rows(results.parse_results(result_topic(spark, tables_dir)))


# --- topic reads and parsing -------------------------------------------------

def read_trade_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the raw trade topic, unchanged, with its text."""
    return trade_topic(spark, tables_dir)


def parse_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades decoded from the raw topic."""
    return parsed_trades(spark, tables_dir)


def bad_trade_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become trades, written to a quarantine table and returned."""
    bad = trades.bad_trade_frames(trade_topic(spark, tables_dir))
    path = f"{run_folder(spark, 'quarantine')}/bad_trade_frames"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with at-least-once replays removed."""
    return trades.trade_dedup(parsed_trades(spark, tables_dir))


def parse_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the result topic."""
    return results.parse_results(result_topic(spark, tables_dir))


def broken_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result messages the history loader skips."""
    return results.broken_results(result_topic(spark, tables_dir))


# --- VWAP ------------------------------------------------------------------------

def sliding_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch replay of the raw topic into 10 s / 1 s VWAP rows per symbol.

    Bad records are left out and counted as the query runs (observed
    metrics named ``bad_trade_records``).
    """
    parsed = trades.parse_trades(trade_topic(spark, tables_dir), observe="bad_trade_records")
    return windows.sliding_vwap(parsed)


def gated_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding VWAP without thin windows (at least 3 trades and volume 1)."""
    return windows.sliding_vwap(parsed_trades(spark, tables_dir), min_trades=3, min_volume=1)


def vwap_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding VWAP rounded once to 2 places."""
    rows = windows.sliding_vwap(parsed_trades(spark, tables_dir), scale=2)
    return rows.select("symbol", "window_start_ms", "window_end_ms", "trade_count", "qty_sum", "vwap")


def window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-slice window partials; a slice is a topic partition."""
    t = parsed_trades(spark, tables_dir).withColumnRenamed("partition", "slice")
    per_second = windows.second_partials(t, keys=["slice"])
    parts = windows.window_partials(per_second, keys=["slice"], with_secs=True)
    return parts.select("slice", "symbol", "window_start_ms", "window_end_ms", "notional_sum", "qty_sum",
                        "trade_count", "event_min_ms", "event_max_ms", "ingest_min_ms", "ingest_max_ms", "secs")


def merge_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final VWAP rows merged from per-slice partials."""
    return windows.merge_partials(window_partials(spark, tables_dir))


def tumbling_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute VWAP bars per symbol."""
    rows = windows.sliding_vwap(parsed_trades(spark, tables_dir), size_s=60, slide_s=60)
    return rows.select("symbol", "ma", "window_start_ms", "window_end_ms", "trade_count", "qty_sum", "vwap",
                       "sec_filled", "event_min_ms", "event_max_ms")


HORIZONS = [(10, 1), (60, 10), (300, 60)]


def multi_horizon_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VWAP over 10 s, 60 s and 300 s horizons from one set of per-second partials."""
    per_second = windows.second_partials(parsed_trades(spark, tables_dir))
    out = None
    for size, slide in HORIZONS:
        rows = windows.finalize(windows.gate(windows.window_partials(per_second, size, slide)), ma=size).select(
            F.lit(size).alias("horizon_s"), "symbol", "window_start_ms", "window_end_ms", "trade_count",
            "qty_sum", "vwap", "sec_filled")
        out = rows if out is None else out.unionByName(rows)
    return out


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-day VWAP per symbol and local day."""
    return analytics.daily_vwap(parsed_trades(spark, tables_dir))


def sliding_vwap_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding VWAP over deduplicated trades."""
    return windows.sliding_vwap(trades.trade_dedup(parsed_trades(spark, tables_dir)))


def normalized_symbol_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding VWAP with symbol spellings unified."""
    return windows.sliding_vwap(trades.normalize_symbols(parsed_trades(spark, tables_dir)))


# --- lateness ----------------------------------------------------------------------

def sliding_vwap_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's on-time result (2 s watermark, late trades ignored)."""
    return arrival.streamed_vwap(parsed_trades(spark, tables_dir), lateness_ms=0)


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time firing plus one cumulative revision per late trade, published append-only.

    Every revision is a new message on the result topic; earlier rows of a
    window are never retracted, so consumers keep the latest by count.
    """
    work = run_folder(spark, "revisions")
    revisions = arrival.late_revisions(parsed_trades(spark, tables_dir))
    revisions.write.mode("overwrite").parquet(f"{work}/revisions")
    rows = spark.read.parquet(f"{work}/revisions")
    write_topic(results.encode_results(rows, keep=["revision"]), f"{work}/result_topic", "vwap.results",
                key=F.col("key"), order_by=["window_end_ms", "revision"])
    return rows


def arrival_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade: lag behind the high-water mark and windows per phase."""
    return arrival.arrival_phases(parsed_trades(spark, tables_dir))


def dropped_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and dropped (trade, window) pairs per symbol and minute."""
    return arrival.dropped_trades(arrival_phases(spark, tables_dir))


def lateness_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and windows that the streaming job would damage, for waiting times from 0 s to ten minutes."""
    return arrival.lateness_what_if(parsed_trades(spark, tables_dir))


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the streamed results that lack late trades in the history table; returns the corrections."""
    t = materialize(parsed_trades(spark, tables_dir), "trades")
    streamed = materialize(arrival.streamed_vwap(t), "streamed")
    closed = F.col("window_end_ms") + arrival.DELAY_MS + arrival.LATENESS_MS <= t.select(F.max("ts_ms")).scalar()
    complete = materialize(windows.sliding_vwap(t).where(closed), "complete")
    path = f"{run_folder(spark, 'history')}/vwap_history"
    history.write_history(history.results_to_history(streamed), path)
    changes = materialize(history.corrections(streamed, complete), "corrections")
    history.correct_history(changes, complete, path)
    return changes


# --- wire and topics -----------------------------------------------------------------

def publish_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode sliding VWAP rows as keyed JSON and write them to a result topic."""
    msgs = results.encode_results(windows.sliding_vwap(parsed_trades(spark, tables_dir)))
    path = f"{run_folder(spark, 'publish')}/results_topic"
    staged = f"{path}_staged"
    msgs.write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    write_topic(written, path, "vwap.results", key=F.col("key"), order_by=["window_end_ms"])
    return written.select("symbol", "window_start_ms", "key", "value")


def raw_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay captured frames unchanged into a raw trade topic."""
    frames = table(spark, tables_dir, "relay_frames")
    msgs = frames.select("frame_seq", F.lit(None).cast("binary").alias("key"),
                         F.col("frame").cast("binary").alias("value"))
    path = f"{run_folder(spark, 'relay')}/raw_topic"
    write_topic(msgs.drop("key"), path, "trades.raw", order_by=["frame_seq"])
    return msgs


def relay_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the relay's frames to a raw topic, then compute the sliding VWAP from it."""
    frames = table(spark, tables_dir, "relay_frames")
    msgs = frames.select("frame_seq", F.col("frame").cast("binary").alias("value"),
                         F.col("received_at").alias("timestamp"))
    path = f"{run_folder(spark, 'relay')}/raw_topic"
    write_topic(msgs, path, "trades.raw", order_by=["frame_seq"])
    return windows.sliding_vwap(trades.parse_trades(read_topic(spark, path)))


# --- history ---------------------------------------------------------------------------

def vwap_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard read of the busiest symbol's stored series."""
    return history.vwap_series(stored_history(spark, tables_dir))


def vwap_series_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history reduced to each window's latest revision."""
    return history.latest_per_window(stored_history(spark, tables_dir))


def vwap_series_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute downsampled series."""
    return history.series_by_minute(history.latest_per_window(stored_history(spark, tables_dir)))


def vwap_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing window ends in each stored series."""
    return history.series_gaps(stored_history(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC hour: how full the stored windows are (full, thin, zero-volume)."""
    return history.coverage_report(history.latest_per_window(stored_history(spark, tables_dir)))


def latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC hour: emit latencies from stored history, unsigned values read back as signed."""
    return history.latency_report(stored_history(spark, tables_dir))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows stored more than once: revisions and replays, and how much the VWAP moved."""
    return history.revision_report(stored_history(spark, tables_dir))


def history_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and stored day: window count, VWAP range, volume-weighted VWAP and coverage."""
    return history.daily_summary(history.latest_per_window(stored_history(spark, tables_dir)))


def history_topic_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history against the result topic over their common time range."""
    stored = materialize(history.latest_per_window(stored_history(spark, tables_dir)), "stored")
    topic = materialize(history.latest_per_window(topic_history_rows(spark, tables_dir)), "topic")
    return history.topic_diff(stored, topic)


def history_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite each history day without exact duplicate rows."""
    path = f"{run_folder(spark, 'history')}/vwap_history"
    history.write_history(history.compact(stored_history(spark, tables_dir)), path, replace_partitions=True)
    return history.read_history(spark, path)


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly consumed results so each window keeps only its latest revision.

    The table is first loaded from the export (latest revision per window),
    then only the days that new results change are rewritten.
    """
    path = f"{run_folder(spark, 'history')}/vwap_history"
    history.write_history(history.latest_per_window(stored_history(spark, tables_dir)), path,
                          replace_partitions=True)
    history.merge_history(materialize(topic_history_rows(spark, tables_dir), "incoming"), path)
    return history.read_history(spark, path)


def history_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stored history and the result topic in the catalog table ``agg.vwap``; returns its days."""
    folder = run_folder(spark, "catalog")
    catalog.define_history(spark, folder, reset=True)
    catalog.append_history(stored_history(spark, tables_dir))
    catalog.append_history(topic_history_rows(spark, tables_dir))
    catalog.define_history(spark, folder)  # as at every start of a job: an existing table stays as it is
    return catalog.stored_days(spark)


def chart_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's stored VWAP series thinned to at most 100 points that keep its shape."""
    return downsampling.chart_points(stored_history(spark, tables_dir))


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute VWAP from the replayed raw topic and write it into a history table by day."""
    path = f"{run_folder(spark, 'history')}/vwap_history"
    rows = history.results_to_history(windows.sliding_vwap(parsed_trades(spark, tables_dir)))
    history.write_history(rows, path, replace_partitions=True)
    return history.read_history(spark, path)


def trade_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw topic into a day-partitioned trade table that outlives it, each trade once."""
    folder = run_folder(spark, "archive")
    archive.archive_trades(trade_topic(spark, tables_dir), folder)
    return archive.read_archive(spark, folder)


# --- trade analytics ----------------------------------------------------------------

def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol totals over the replay: trades, volume, notional, price range, maker share, time span."""
    return analytics.symbol_activity(parsed_trades(spark, tables_dir))


def top_symbols_by_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five symbols with most traded notional in each UTC hour."""
    return analytics.top_symbols_by_notional(parsed_trades(spark, tables_dir))


def trade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent stretches of more than ten seconds between a symbol's trades."""
    return analytics.trade_gaps(parsed_trades(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced more than 5% away from the VWAP of the window ending just after them."""
    t = materialize(parsed_trades(spark, tables_dir), "trades")
    return analytics.price_outliers(t, windows.sliding_vwap(t))


def buy_sell_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute: buyer- against seller-initiated volume from the maker flag."""
    return analytics.buy_sell_imbalance(parsed_trades(spark, tables_dir))


def anchored_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running VWAP per symbol from local midnight (Copenhagen) up to each second with trades."""
    return analytics.anchored_vwap(parsed_trades(spark, tables_dir))


def vwap_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding VWAP with volume-weighted standard-deviation bands."""
    return analytics.vwap_bands(parsed_trades(spark, tables_dir))


def vwap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change between consecutive VWAP windows of each symbol (a return series)."""
    return analytics.vwap_changes(windows.sliding_vwap(parsed_trades(spark, tables_dir)))


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute: realized volatility of one-second VWAP log returns."""
    return analytics.realized_volatility(parsed_trades(spark, tables_dir))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute: delay from trade time to arrival in the topic."""
    return analytics.ingest_lag_report(parsed_trades(spark, tables_dir))


def out_of_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: how many trades arrive behind an earlier event time, and how far."""
    return quality.out_of_order_report(parsed_trades(spark, tables_dir))


def trade_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of trading per symbol: runs separated by at least five seconds of silence."""
    return analytics.trade_bursts(parsed_trades(spark, tables_dir))


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume at price per symbol and UTC hour in 0.1% buckets, point of control marked."""
    return analytics.volume_profile(parsed_trades(spark, tables_dir))


def ewma_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed per-second VWAP per symbol (one-minute time constant)."""
    return analytics.ewma_vwap(parsed_trades(spark, tables_dir))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of ingest lag per symbol and UTC hour."""
    return analytics.approx_lag_quantiles(parsed_trades(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p1, median and p99 of trade price per symbol and minute."""
    return analytics.approx_price_quantiles(parsed_trades(spark, tables_dir))


def approx_distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trade ids per symbol and UTC hour, to size replays."""
    return analytics.approx_distinct_trades(parsed_trades(spark, tables_dir))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with more than 5% of a minute's trades, with their counts."""
    return analytics.heavy_hitter_symbols(parsed_trades(spark, tables_dir))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose volume is far above the symbol's trailing hour (z-score above 4)."""
    return analytics.volume_anomalies(parsed_trades(spark, tables_dir))


def candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price candles per symbol over one minute, five minutes and one hour."""
    return charts.candles(trades.trade_dedup(parsed_trades(spark, tables_dir)))


def vwap_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments when a symbol's 10-second VWAP crosses its 60-second VWAP."""
    return charts.vwap_crossovers(parsed_trades(spark, tables_dir))


def return_correlation_vs_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each symbol's minute returns move with those of the listed reference symbols."""
    return charts.reference_correlation(parsed_trades(spark, tables_dir), table(spark, tables_dir, "reference_symbols"))


def index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level of each listed index, second by second, from its legs' trades."""
    return indices.index_levels(parsed_trades(spark, tables_dir), table(spark, tables_dir, "reference_symbols"))


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades and active seconds per symbol and span, from stored one-minute summaries."""
    return summaries.activity_rollup(materialize(
        summaries.minute_summaries(parsed_trades(spark, tables_dir)), "minute_summaries"))


def trade_markouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the market moved with or against a trade's initiator, one second to half an hour later."""
    return ranges.trade_markouts(trades.trade_dedup(parsed_trades(spark, tables_dir)))


# --- quality ------------------------------------------------------------------------------

def frame_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON keys and value types of the raw topic's frames per event type, and since when they occur."""
    return formats.frame_format_report(trade_topic(spark, tables_dir))


def frame_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bad, unpriced, odd-quantity, time-fallback, replayed and non-canonical frames."""
    return quality.frame_quality_report(trade_topic(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, record count, missing offsets and gap runs."""
    return quality.offset_gaps(trade_topic(spark, tables_dir))


def missed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of exchange trades that the raw topic lacks in usable form, to fetch them again."""
    return quality.missed_trades(parsed_trades(spark, tables_dir))


def relay_reconnect_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade frames the relay received again after a reconnect, with the first copy."""
    return quality.relay_reconnect_repeats(table(spark, tables_dir, "relay_frames"))


# --- streams ------------------------------------------------------------------------------

SLICE_S = 1800  # seconds of arrivals fed to a stream at a time, as a live topic fills up


def _vwap_stream_run(spark: SparkSession, tables_dir: str, name: str, slice_s: int,
                     with_history: bool = False, **settings) -> tuple[str, str]:
    work = run_folder(spark, name)
    raw_topic, result_topic = f"{work}/raw_topic", f"{work}/result_topic"
    records = table(spark, tables_dir, "trade_frames")
    for _ in vwap_stream.replay_in_arrival_order(records, raw_topic, slice_s):
        vwap_stream.run_exact_vwap(spark, raw_topic, f"{work}/vwap", result_topic=result_topic, **settings)
        if with_history:
            history_loader.run_history_loader(spark, result_topic, f"{work}/vwap_history",
                                              f"{work}/history_checkpoint", run="stream")
    return work, result_topic


def sliding_vwap_stream(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """The streaming VWAP job over the raw topic, publishing final windows to a result topic."""
    work, _ = _vwap_stream_run(spark, tables_dir, "vwap_stream", slice_s)
    return vwap_stream.emitted_results(spark, f"{work}/vwap")


PRODUCER = {"kafka.acks": "all", "kafka.enable.idempotence": "true", "kafka.compression.type": "zstd",
            "kafka.linger.ms": "10", "kafka.batch.size": "32768"}


def vwap_stream_five_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job over five-minute windows, without thin ones, with prices to four places."""
    work, _ = _vwap_stream_run(spark, tables_dir, "vwap_five_minutes", SLICE_S, size_s=300, slide_s=60,
                               min_trades=3, min_volume=1, scale=4, producer_options=PRODUCER)
    return vwap_stream.emitted_results(spark, f"{work}/vwap")


def vwap_stream_watermarked(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """The streaming job under Spark's own watermark, which moves between micro-batches only."""
    work = run_folder(spark, "vwap_watermarked")
    for _ in vwap_stream.replay_in_arrival_order(table(spark, tables_dir, "trade_frames"), f"{work}/raw_topic", slice_s):
        vwap_stream.run_watermarked_vwap(spark, f"{work}/raw_topic", f"{work}/vwap", f"{work}/result_topic")
    return vwap_stream.emitted_results(spark, f"{work}/vwap")


class _FailOnceAfter:
    """Wraps a batch handler so the query dies right after one batch's writes.

    The batch's output is written but its offsets are not committed, so the
    restarted query runs that batch again with the same id, exactly as after
    a crash between writing and committing.
    """

    def __init__(self, handler, batch_id: int):
        self.handler, self.batch_id, self.failed = handler, batch_id, False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.handler(batch, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError(f"stopped after writing batch {batch_id}")


def _stopped_once(run, crashing: _FailOnceAfter) -> None:
    """Run a query up to its planned stop; any other failure, or none at all, is an error."""
    try:
        run()
    except StreamingQueryException:
        if not crashing.failed:
            raise
    if not crashing.failed:
        raise RuntimeError("the query ended before its planned stop")


def stream_restart(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """Stop the streaming job mid-input and restart it from its checkpoint.

    The query dies right after writing its first batch, before committing it.
    The restart on the same checkpoint runs that batch again (replacing its
    output), then the rest of the input. The output is every row emitted by both runs.
    """
    work = run_folder(spark, "vwap_restart")
    raw_topic, vwap_dir = f"{work}/raw_topic", f"{work}/vwap"
    records = table(spark, tables_dir, "trade_frames")
    slices = vwap_stream.replay_in_arrival_order(records, raw_topic, slice_s)
    next(slices)
    crashing = _FailOnceAfter(vwap_stream.ExactVwapBatch(vwap_dir, topic=f"{work}/result_topic"), 0)
    _stopped_once(read_topic(spark, raw_topic, stream=True).writeStream.foreachBatch(crashing)
                       .option("checkpointLocation", f"{vwap_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination, crashing)
    vwap_stream.run_exact_vwap(spark, raw_topic, vwap_dir, result_topic=f"{work}/result_topic")
    for _ in slices:
        vwap_stream.run_exact_vwap(spark, raw_topic, vwap_dir, result_topic=f"{work}/result_topic")
    return vwap_stream.emitted_results(spark, vwap_dir)


def late_revisions_stream(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """The streaming job with a corrected result per late trade, stopped midway and restarted from its checkpoint."""
    work = run_folder(spark, "live_revisions")
    raw_topic, result_topic = f"{work}/raw_topic", f"{work}/result_topic"
    slices = vwap_stream.replay_in_arrival_order(table(spark, tables_dir, "trade_frames"), raw_topic, slice_s)
    next(slices)
    crashing = _FailOnceAfter(revisions.PublishRevisions(work, result_topic, arrival.SIZE_S), 0)
    _stopped_once(lambda: revisions.run_revisions(spark, raw_topic, work, result_topic, publish=crashing), crashing)
    revisions.run_revisions(spark, raw_topic, work, result_topic)
    for _ in slices:
        revisions.run_revisions(spark, raw_topic, work, result_topic)
    return revisions.published_revisions(spark, work)


FEED_SLICE_S = 600


def two_feed_vwap_stream(spark: SparkSession, tables_dir: str, slice_s: int = FEED_SLICE_S) -> DataFrame:
    """Live VWAP over the raw topic and the relay's own feed; one that falls silent doesn't hold back the results."""
    work = run_folder(spark, "two_feeds")
    both = feeds.as_topic(table(spark, tables_dir, "trade_frames"), table(spark, tables_dir, "relay_frames"))
    for _ in vwap_stream.replay_in_arrival_order(both, f"{work}/feeds", slice_s):
        feeds.run_feeds(spark, f"{work}/feeds", f"{work}/vwap", f"{work}/result_topic")
    feeds.silence(both).write.mode("append").parquet(f"{work}/feeds")
    feeds.run_feeds(spark, f"{work}/feeds", f"{work}/vwap", f"{work}/result_topic")
    return vwap_stream.emitted_results(spark, f"{work}/vwap")


DROP_LOG_S = 300


def late_drop_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the streaming job read and dropped in each five minutes of arrivals, logged while it runs."""
    work, _ = _vwap_stream_run(spark, tables_dir, "drop_log", DROP_LOG_S, logged=True)
    return vwap_stream.late_drop_log(spark, f"{work}/vwap").select(
        floor_to(F.col("first_arrival_ms"), 1000 * DROP_LOG_S).alias("batch_start_ms"), "records", "bad", "trades",
        "watermark_ms", "dropped_pairs", "dropped_trades")


def open_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that the streaming job still holds open after the whole raw topic, read from its checkpoint."""
    work = run_folder(spark, "open_windows")
    table(spark, tables_dir, "trade_frames").write.parquet(f"{work}/raw_topic")
    vwap_stream.run_watermarked_vwap(spark, f"{work}/raw_topic", f"{work}/vwap", f"{work}/result_topic")
    return vwap_stream.open_windows(spark, f"{work}/vwap")


def relay_publish_stream(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """Publish the relay's frames live, each trade once, also across a stop and restart."""
    work = run_folder(spark, "relay_stream")
    captured, topic = f"{work}/captured", f"{work}/raw_topic"
    slices = vwap_stream.replay_in_arrival_order(table(spark, tables_dir, "relay_frames"), captured, slice_s, "received_at")
    next(slices)
    crashing = _FailOnceAfter(relay.PublishFrames(work, topic), 0)
    _stopped_once(lambda: relay.run_relay(spark, captured, work, topic, publish=crashing), crashing)
    relay.run_relay(spark, captured, work, topic)
    for _ in slices:
        relay.run_relay(spark, captured, work, topic)
    return relay.published_frames(spark, work)


def trades_to_history_stream(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """Raw trades to the result topic, and from the topic into a history table, both streaming."""
    work, _ = _vwap_stream_run(spark, tables_dir, "vwap_to_history", slice_s, with_history=True)
    return history_loader.loaded_history(spark, f"{work}/vwap_history")


FILE_MESSAGES = 250_000  # most result messages in a file of the topic
BATCH_FILES = 64  # files that a history load takes at a time


def _captured_results(spark: SparkSession, tables_dir: str, topic: str) -> str:
    """Store the captured result topic in files of bounded size; returns its location."""
    table(spark, tables_dir, "result_records").write.option("maxRecordsPerFile", FILE_MESSAGES).parquet(topic)
    return topic


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the result topic into the day-partitioned history table."""
    work = run_folder(spark, "history_load")
    topic = _captured_results(spark, tables_dir, f"{work}/result_topic")
    history_loader.run_history_loader(spark, topic, f"{work}/vwap_history", f"{work}/checkpoint", max_files_per_batch=BATCH_FILES)
    return history_loader.loaded_history(spark, f"{work}/vwap_history")


def history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the history table and fill it again from the whole result topic."""
    work = run_folder(spark, "history_rebuild")
    existing = history.open_history(spark, f"{work}/vwap_history")
    history_loader.store_batch(stored_history(spark, tables_dir), existing, "export")
    topic = _captured_results(spark, tables_dir, f"{work}/result_topic")
    rebuilt = history_loader.refill_history(spark, topic, f"{work}/vwap_history", reset=True, max_files_per_batch=BATCH_FILES)
    return history_loader.loaded_history(spark, rebuilt)


def history_load_restart(spark: SparkSession, tables_dir: str, slice_s: int = SLICE_S) -> DataFrame:
    """Load the result topic, die right after one batch's writes, restart and finish.

    The batch that was written but not committed runs again after the
    restart; it owns its history files, so it replaces them instead of
    adding rows, and the table equals one uninterrupted load.
    """
    work = run_folder(spark, "history_load_restart")
    topic, table_path, checkpoint = f"{work}/result_topic", f"{work}/vwap_history", f"{work}/checkpoint"
    slices = vwap_stream.replay_in_arrival_order(table(spark, tables_dir, "result_records"), topic, slice_s,
                                                  max_records_per_file=FILE_MESSAGES)
    next(slices)
    crashing = _FailOnceAfter(history_loader.HistoryLoadBatch(table_path, "restart"), 0)
    _stopped_once(read_topic(spark, topic, stream=True, options={"maxFilesPerTrigger": str(BATCH_FILES)}).writeStream.foreachBatch(crashing)
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination, crashing)
    history_loader.run_history_loader(spark, topic, table_path, checkpoint, run="restart", max_files_per_batch=BATCH_FILES)
    for _ in slices:
        history_loader.run_history_loader(spark, topic, table_path, checkpoint, run="restart", max_files_per_batch=BATCH_FILES)
    return history_loader.loaded_history(spark, table_path)


# --- models -------------------------------------------------------------------------------

def symbol_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring tiers of symbols by trading profile."""
    return models.symbol_clusters(materialize(parsed_trades(spark, tables_dir), "trades"))


def vwap_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-window VWAP move predictions with a time-based hold-out."""
    t = materialize(parsed_trades(spark, tables_dir), "trades")
    return models.vwap_forecast(windows.sliding_vwap(t), t)


def trade_side_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggressor-side predictions for every priced trade with a time-based hold-out."""
    return models.trade_side_classifier(materialize(parsed_trades(spark, tables_dir), "trades"))
