"""The streaming VWAP job: raw trade topic in, final window results out.

Two modes:

* :func:`watermarked_vwap` is Spark's own event-time aggregation:
  ``withWatermark`` plus a sliding ``window`` in append mode. Spark moves its
  watermark between micro-batches, so the set of late trades it drops
  depends on batch boundaries.
* :class:`ExactVwapBatch` reproduces the per-trade rule whatever the batch
  boundaries: a (trade, window) pair counts while the largest event time
  seen *before the trade arrived* is below ``end + delay + lateness``. Each
  micro-batch carries in the open windows (mergeable partials) and the
  high-water mark from the previous batch, adds its own kept pairs, emits
  the windows that closed and stores the rest for the next batch. State and
  outputs are written per batch id, so a replayed batch overwrites its own
  files: offsets come from the stream checkpoint, state from the batch
  before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.decimals import NOTIONAL, VOLUME
from tickwise.functions.timecols import epoch_second, floor_div
from tickwise.operators import arrival, results, trades, windows
from tickwise.session import path_exists, remove_made, rocksdb_state
from tickwise.sources.topic import BATCH_SPLITS_PER_CORE, read_topic, spread, write_topic

PARTIAL_SCHEMA = (
    "symbol string, window_start_ms bigint, window_end_ms bigint, notional_sum decimal(38,16), "
    "qty_sum decimal(28,8), trade_count bigint, event_min_ms bigint, event_max_ms bigint, "
    "ingest_min_ms bigint, ingest_max_ms bigint, sec_mask array<bigint>"
)


def watermarked_vwap(trade_stream: DataFrame, size: str = "10 seconds", slide: str = "1 second",
                     delay: str = "3 seconds") -> DataFrame:
    """Sliding VWAP with Spark's watermark (append mode emits each window once).

    The delay defaults to watermark delay plus allowed lateness, so a
    window's single row is its final value; ``"2 seconds"`` gives the
    on-time firing instead.
    """
    seconds = int(size.split()[0])
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    # a window's seconds differ modulo its size, so they can share one mask without its start
    mask = windows.seconds_mask(F.pmod(epoch_second(F.col("ts_ms")), F.lit(seconds)), seconds)
    timed = trade_stream.withColumns({"event_ts": F.timestamp_millis("ts_ms"), "sec_mask": mask})
    agg = (timed.withWatermark("event_ts", delay)
           .groupBy("symbol", F.window("event_ts", size, slide).alias("w"))
           .agg(F.sum(F.when(priced, F.col("price") * F.col("quantity"))).alias("notional_sum"),
                F.sum(F.when(priced, F.col("quantity"))).alias("qty_sum"),
                F.count(F.lit(1)).alias("trade_count"),
                F.min("ts_ms").alias("event_min_ms"), F.max("ts_ms").alias("event_max_ms"),
                F.min("ingest_ms").alias("ingest_min_ms"), F.max("ingest_ms").alias("ingest_max_ms"),
                windows.seconds_in(windows.unite_masks(F.col("sec_mask"), seconds)).alias("sec_filled")))
    parts = agg.select(
        "symbol", F.unix_millis("w.start").alias("window_start_ms"), F.unix_millis("w.end").alias("window_end_ms"),
        F.coalesce("notional_sum", F.lit(0)).cast(NOTIONAL).alias("notional_sum"),
        F.coalesce("qty_sum", F.lit(0)).cast(VOLUME).alias("qty_sum"),
        "trade_count", "event_min_ms", "event_max_ms", "ingest_min_ms", "ingest_max_ms", "sec_filled")
    return windows.finalize(windows.gate(parts), ma=seconds)


class ExactVwapBatch:
    """``foreachBatch`` handler of the exact streaming VWAP job.

    Windows of ``size_s`` seconds start every ``slide_s``. Windows below ``min_trades`` or ``min_volume`` are not emitted; ``scale``
    is the number of places of the VWAP. ``producer_options`` go to the
    result topic's Kafka writer. Once a batch is committed, the open windows
    stored before it are of no use: a running job deletes those it wrote itself,
    so only the last ones of each run stay.
    """

    def __init__(self, work_dir: str, topic: str | None = None, size_s: int = arrival.SIZE_S,
                 delay_ms: int = arrival.DELAY_MS, lateness_ms: int = arrival.LATENESS_MS,
                 min_trades: int = 0, min_volume=0, scale: int = 8, producer_options: dict | None = None,
                 slide_s: int = 1):
        self.work_dir = work_dir.rstrip("/")
        self.topic = topic
        self.size_s, self.slide_s = size_s, slide_s
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms
        self.min_trades, self.min_volume, self.scale = min_trades, min_volume, scale
        self.producer_options = producer_options
        self.bad_counts: dict[int, int] = {}
        self.written: dict[int, str] = {}  # this run's stored windows by batch

    def _state(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, int | None]:
        empty = spark.createDataFrame([], PARTIAL_SCHEMA)
        if batch_id < 0:
            return empty, None
        # a missing or unreadable mark stops the job: without it, windows would restart from nothing
        mark = spark.read.parquet(f"{self.work_dir}/mark/batch={batch_id}").first()
        open_path = f"{self.work_dir}/state/batch={batch_id}/closed=false"
        state = spark.read.schema(PARTIAL_SCHEMA).parquet(open_path) if path_exists(spark, open_path) else empty
        return state, (mark["high_water_ms"] if mark else None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Decode the micro-batch once; the bad count, the batch's largest
        # event time and the windows all read this copy.
        records = spread(batch.select("topic", "partition", "offset", "timestamp", "value"), BATCH_SPLITS_PER_CORE)
        decoded = trades.decode_records(records).select(
            "topic", "partition", "offset", "reason", "symbol", "price", "quantity", "ts_ms",
            F.unix_millis("timestamp").alias("ingest_ms")).persist()
        try:
            self._process(spark, decoded, batch_id)
        finally:
            decoded.unpersist()

    def _judge(self, decoded: DataFrame, high_water: int | None, batch_max: int | None,
               batch_id: int) -> tuple[DataFrame, int | None]:
        """The batch's trades with the high-water mark that decides on each, and the mark after the batch."""
        marked = arrival.with_prior_max(decoded.where(F.col("reason").isNull()).drop("reason"))
        if high_water is not None:
            marked = marked.withColumn("prior_max_ms", F.greatest("prior_max_ms", F.lit(high_water)))
        return marked, max((m for m in (high_water, batch_max) if m is not None), default=None)

    def _process(self, spark: SparkSession, decoded: DataFrame, batch_id: int) -> None:
        good = F.col("reason").isNull()
        stats = decoded.agg(
            F.count(F.when(~good, True)).alias("bad"),
            F.max(F.when(good, F.col("ts_ms"))).alias("batch_max")).first()
        self.bad_counts[batch_id] = stats["bad"]
        carried, high_water = self._state(spark, batch_id - 1)
        marked, new_mark = self._judge(decoded, high_water, stats["batch_max"], batch_id)
        keep = arrival.first_kept_start(F.col("prior_max_ms"), self.size_s, self.delay_ms + self.lateness_ms)
        per_second = windows.second_partials(marked.withColumn("_keep_from", keep), keys=["_keep_from"])
        fresh = windows.window_partials(per_second, self.size_s, self.slide_s, keep_from_col="_keep_from",
                                        unique_seconds=False, with_mask=True).drop("sec_filled")
        merged = carried.unionByName(fresh).groupBy("symbol", "window_start_ms", "window_end_ms").agg(
            F.sum("notional_sum").cast(NOTIONAL).alias("notional_sum"),
            F.sum("qty_sum").cast(VOLUME).alias("qty_sum"),
            F.sum("trade_count").alias("trade_count"),
            F.min("event_min_ms").alias("event_min_ms"), F.max("event_max_ms").alias("event_max_ms"),
            F.min("ingest_min_ms").alias("ingest_min_ms"), F.max("ingest_max_ms").alias("ingest_max_ms"),
            windows.unite_masks(F.col("sec_mask"), self.size_s).alias("sec_mask"))
        # One write splits the merged windows: open ones are the next state,
        # closed ones are finalised and emitted below.
        horizon = F.lit(new_mark if new_mark is not None else -(2 ** 62)).cast("bigint")
        closed_cond = F.col("window_end_ms") + F.lit(self.delay_ms + self.lateness_ms) <= horizon
        state_path = f"{self.work_dir}/state/batch={batch_id}"
        merged.withColumn("closed", closed_cond).write.mode("overwrite").partitionBy("closed").parquet(state_path)
        self.written[batch_id] = state_path
        closed = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{state_path}/closed=true") if path_exists(
            spark, f"{state_path}/closed=true") else spark.createDataFrame([], PARTIAL_SCHEMA)
        closed = closed.withColumn("sec_filled", windows.seconds_in(F.col("sec_mask")))
        final = windows.finalize(windows.gate(closed, self.min_trades, self.min_volume), ma=self.size_s,
                                 scale=self.scale)
        final.write.mode("overwrite").parquet(f"{self.work_dir}/results/batch={batch_id}")
        if self.topic:
            emitted = spark.read.parquet(f"{self.work_dir}/results/batch={batch_id}")
            write_topic(results.encode_results(emitted), self.topic, "vwap.results", key=F.col("key"),
                        order_by=["window_end_ms"], options=self.producer_options)
        # The high-water mark carried to the next batch, and how many records
        # this batch skipped as bad.
        spark.createDataFrame([(new_mark, stats["bad"])], "high_water_ms bigint, bad_records bigint").write.mode(
            "overwrite").parquet(f"{self.work_dir}/mark/batch={batch_id}")
        # this batch may run again and needs the state before it, but none that is older
        for old in [b for b in self.written if b < batch_id - 1]:
            remove_made(spark, self.written.pop(old))


class LoggedVwapBatch(ExactVwapBatch):
    """The exact streaming VWAP job that also logs each batch: its records and what a watermark would drop.

    The watermark is the largest event time of all earlier batches less the waiting time.
    A batch that is run again replaces its row (see :func:`late_drop_log`).
    """

    def _process(self, spark: SparkSession, decoded: DataFrame, batch_id: int) -> None:
        super()._process(spark, decoded, batch_id)
        _, high_water = self._state(spark, batch_id - 1)
        watermark = F.lit(None if high_water is None else high_water - self.delay_ms - self.lateness_ms).cast("bigint")
        pairs = self.size_s // self.slide_s
        # windows that end by the watermark, of those that hold the trade's second
        first_open = arrival.first_kept_start(watermark, self.size_s, 0)
        second = floor_div(F.col("ts_ms"), 1000)
        still_open = F.size(windows.window_starts(second, self.size_s, self.slide_s, first_open))
        dropped = F.when(F.col("reason").isNull() & watermark.isNotNull(), pairs - still_open).otherwise(0)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        decoded.agg(
            F.min("ingest_ms").alias("first_arrival_ms"), F.count("*").alias("records"), F.count("reason").alias("bad"),
            (F.count("*") - F.count("reason")).alias("trades"), watermark.alias("watermark_ms"),
            total(dropped).alias("dropped_pairs"), total((dropped == pairs).cast("int")).alias("dropped_trades"),
        ).where("records > 0").write.mode("overwrite").parquet(f"{self.work_dir}/drop_log/batch={batch_id}")


def late_drop_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per batch of a :class:`LoggedVwapBatch` job, written as the batch ended."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/drop_log").drop("batch")


def run_exact_vwap(spark: SparkSession, topic_location: str, work_dir: str, result_topic: str | None = None,
                   max_files_per_batch: int | None = None, logged: bool = False, **settings) -> ExactVwapBatch:
    """Process everything available on the raw topic, then stop (restartable).

    ``settings`` are those of :class:`ExactVwapBatch`; ``logged`` adds the log of :class:`LoggedVwapBatch`.
    """
    handler = (LoggedVwapBatch if logged else ExactVwapBatch)(work_dir, topic=result_topic, **settings)
    options = {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else None
    query = (read_topic(spark, topic_location, stream=True, options=options).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler


def run_watermarked_vwap(spark: SparkSession, topic_location: str, work_dir: str, result_topic: str) -> None:
    """Process everything available on the raw topic under Spark's own watermark, then stop (restartable).

    Each micro-batch's final windows are stored under its id and published to ``result_topic``.
    """
    work_dir = work_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{work_dir}/results/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        write_topic(results.encode_results(batch.sparkSession.read.parquet(path)), result_topic, "vwap.results",
                    key=F.col("key"), order_by=["window_end_ms"])

    with rocksdb_state(spark):
        query = (watermarked_vwap(trades.parse_trades(read_topic(spark, topic_location, stream=True))).writeStream
                 .foreachBatch(publish).option("checkpointLocation", f"{work_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def open_windows(spark: SparkSession, work_dir: str, size_s: int = arrival.SIZE_S) -> DataFrame:
    """The windows that a stopped :func:`run_watermarked_vwap` job still holds open, with their sums so far.

    Read from the state in the job's checkpoint, which is left as it is. ``size_s`` is
    the job's window length. Windows of negative volume are listed too.
    """
    words = [f"word_{i}" for i in range(len(windows.mask_words(size_s)))]
    fields = ["notional_sum decimal(38,16)", "_1 boolean", "qty_sum decimal(28,8)", "_2 boolean",
              *(f"{c} bigint" for c in ["trade_count", "event_min_ms", "event_max_ms", "_3", "_4", *words])]
    state = spark.read.format("statestore").load(f"{work_dir.rstrip('/')}/checkpoint")
    # the store names sums after their functions, so they are told apart by place
    held = state.select("key", F.col("value").cast(f"struct<{', '.join(fields)}>").alias("v"))
    return held.select(
        "key.symbol", F.unix_millis("key.window.start").alias("window_start_ms"),
        F.unix_millis("key.window.end").alias("window_end_ms"), "v.trade_count",
        F.coalesce("v.notional_sum", F.lit(0)).cast(NOTIONAL).alias("notional_sum"),
        F.coalesce("v.qty_sum", F.lit(0)).cast(VOLUME).alias("qty_sum"),
        windows.seconds_in(F.array(*[f"v.{w}" for w in words])).cast("int").alias("sec_filled"),
        "v.event_min_ms", "v.event_max_ms")


def skipped_bad_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Bad records skipped per micro-batch (``batch``, ``bad_records``)."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/mark").select("batch", "bad_records")


def emitted_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """All result rows the exact job has emitted so far."""
    path = f"{work_dir.rstrip('/')}/results"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _RESULT_TYPES))
    rows = spark.read.parquet(path)
    return rows.select(*windows.RESULT_COLUMNS)


_RESULT_TYPES = [("symbol", "string"), ("ma", "int"), ("window_start_ms", "bigint"), ("window_end_ms", "bigint"),
                 ("trade_count", "bigint"), ("qty_sum", "decimal(28,8)"), ("vwap", "decimal(38,8)"),
                 ("sec_filled", "int"), ("event_min_ms", "bigint"), ("event_max_ms", "bigint"),
                 ("emit_ms", "bigint"), ("event_latency_ms", "bigint"), ("first_ingest_latency_ms", "bigint"),
                 ("last_ingest_latency_ms", "bigint")]


def replay_in_arrival_order(records: DataFrame, topic_location: str, slice_s: int, arrived: str = "timestamp",
                            max_records_per_file: int = 0):
    """Append ``records`` to a Parquet topic in slices of ``slice_s`` seconds of arrival time (column ``arrived``).

    A generator: it yields after each slice so a stream can process it, the way
    a live topic fills up. More records in the same time give larger slices, a
    longer time gives more of them; times without records give none.
    """
    number = F.floor(F.unix_seconds(arrived) / slice_s)
    for row in records.select(number.alias("n")).distinct().orderBy("n").collect():
        start, end = (F.timestamp_seconds(F.lit(n * slice_s)) for n in (row.n, row.n + 1))
        records.where((F.col(arrived) >= start) & (F.col(arrived) < end)).write.mode("append").option(
            "maxRecordsPerFile", max_records_per_file).parquet(topic_location)
        yield row.n


def clock_free(df: DataFrame) -> DataFrame:
    """Result rows without the output-time columns, for comparing runs."""
    return df.drop("emit_ms", "event_latency_ms", "first_ingest_latency_ms", "last_ingest_latency_ms")
