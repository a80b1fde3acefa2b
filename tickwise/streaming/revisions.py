"""Live revisions: each window's result when it is due, then a corrected one per late trade.

Two streaming queries in a row. The first judges every trade by the largest event
time seen before it arrived, which spans all symbols, and stores what each window
gathers: one partial sum of its punctual trades per micro-batch, and its late
trades one by one. The second keeps the open windows in Spark's keyed state and
publishes their results. An event-time timer fires windows that no late trade
touches, and frees those that are closed for good. The state is keyed by symbol and
minute, so a busy symbol's windows are spread and a key never holds more than a
minute of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.functions.decimals import NOTIONAL, VOLUME
from tickwise.functions.timecols import floor_div
from tickwise.operators import arrival, results, trades, windows
from tickwise.session import path_exists, rocksdb_state
from tickwise.sources.topic import BATCH_SPLITS_PER_CORE, read_topic, spread, write_topic

_SUMS = {"notional_sum": NOTIONAL, "qty_sum": VOLUME, "trade_count": "bigint", "event_min_ms": "bigint",
         "event_max_ms": "bigint", "ingest_min_ms": "bigint", "ingest_max_ms": "bigint", "sec_mask": "array<bigint>"}
_WINDOW = {"window_start_ms": "bigint", "window_end_ms": "bigint"}
_OPEN = {**_WINDOW, "revision": "int", **_SUMS}
_PAIR = {"symbol": "string", **_WINDOW, "late": "int", "ingest_ms": "bigint", "partition": "int", "offset": "bigint",
         **_SUMS, "mark_ms": "bigint"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


_MINUTE_MS = 60_000


class JudgeArrivals:
    """``foreachBatch`` handler of the first query: writes the batch's pairs and the high-water mark after it.

    A batch that is run again after a stop finds its pairs complete and leaves them as they are.
    """

    def __init__(self, work_dir: str, size_s: int, delay_ms: int, lateness_ms: int):
        self.work_dir, self.settings = work_dir, (size_s, delay_ms, lateness_ms)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, pairs = batch.sparkSession, f"{self.work_dir}/pairs/batch={batch_id}"
        if path_exists(spark, f"{pairs}/_SUCCESS"):
            return
        before = None
        if batch_id:  # a missing mark stops the job: without it, late trades would count as punctual
            before = spark.read.parquet(f"{self.work_dir}/marks/batch={batch_id - 1}").first().mark_ms
        parsed = trades.parse_trades(spread(
            batch.select("partition", "offset", "timestamp", "value"), BATCH_SPLITS_PER_CORE)).persist()
        try:
            marks = [m for m in (before, parsed.agg(F.max("ts_ms")).first()[0]) if m is not None]
            mark = F.lit(max(marks, default=None)).cast("bigint").alias("mark_ms")
            spark.range(1).select(mark).write.mode("overwrite").parquet(f"{self.work_dir}/marks/batch={batch_id}")
            judged = arrival.with_prior_max(parsed).withColumn(
                "prior_max_ms", F.greatest("prior_max_ms", F.lit(before).cast("bigint")))
            arrival.revision_pairs(judged, *self.settings).select("*", mark).write.mode("overwrite").parquet(pairs)
        finally:
            parsed.unpersist()


class OpenWindow:
    """What a window has gathered so far, and the number of its next firing."""

    def __init__(self, end: int, revision: int = 0, sums: tuple | None = None):
        self.end, self.revision, self.sums = end, revision, sums

    def add(self, notional, volume, *rest) -> None:
        *numbers, mask = rest
        new = (notional or Decimal(0), volume or Decimal(0), *(None if n is None else int(n) for n in numbers),
               [int(word) for word in mask])
        if self.sums:
            old = self.sums
            least = lambda a, b: min((x for x in (a, b) if x is not None), default=None)
            most = lambda a, b: max((x for x in (a, b) if x is not None), default=None)
            new = (old[0] + new[0], old[1] + new[1], old[2] + new[2], min(old[3], new[3]), max(old[4], new[4]),
                   least(old[5], new[5]), most(old[6], new[6]), [a | b for a, b in zip(old[7], new[7])])
        self.sums = new

    def fire(self, start: int) -> tuple:
        self.revision += 1
        return start, self.end, self.revision - 1, *self.sums


def _firings(delay_ms: int, lateness_ms: int):
    """The second query's state function: rows of one symbol's windows of one minute in, their firings out."""

    def run(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = {w[0]: OpenWindow(*w[1:3], tuple(w[3:])) for w in state.get[0]} if state.exists else {}
        mark, fired = state.getCurrentWatermarkMs() + 1, []  # the watermark trails the mark by 1 ms
        for start, window in held.items():
            if not window.revision and mark >= window.end + delay_ms:
                fired.append(window.fire(start))
        if not state.hasTimedOut:
            rows = pd.concat(list(batches)).sort_values(arrival.PAIR_ORDER)[[*_WINDOW, "late", *_SUMS]].astype(object)
            for start, end, late, *sums in rows.where(rows.notna(), None).itertuples(index=False):
                window = held.setdefault(start, OpenWindow(end))
                if late and window.sums and not window.revision:
                    fired.append(window.fire(start))
                window.add(*sums)
                if late:
                    fired.append(window.fire(start))
        kept = {s: w for s, w in held.items() if mark < w.end + delay_ms + lateness_ms}
        if kept:
            state.update(([(s, w.end, w.revision, *w.sums) for s, w in kept.items()],))
            due = min(w.end + delay_ms + (lateness_ms if w.revision else 0) for w in kept.values())
            state.setTimeoutTimestamp(max(due - 2, mark))
        elif state.exists:
            state.remove()
        if fired:
            frame = pd.DataFrame(fired, columns=list(_OPEN), dtype=object)
            yield frame.assign(symbol=key[0])[["symbol", *frame.columns]]

    return run


def revised_windows(pairs: DataFrame, delay_ms: int = arrival.DELAY_MS,
                    lateness_ms: int = arrival.LATENESS_MS) -> DataFrame:
    """Every firing of every window, from a stream of the pairs that :class:`JudgeArrivals` writes."""
    timed = pairs.withColumns({"mark": F.timestamp_millis("mark_ms"),
                               "minute": floor_div(F.col("window_start_ms"), _MINUTE_MS)})
    return timed.withWatermark("mark", "1 millisecond").groupBy("symbol", "minute").applyInPandasWithState(
        _firings(delay_ms, lateness_ms), _schema({"symbol": "string", **_OPEN}), f"windows array<struct<{_schema(_OPEN)}>>", "append", GroupStateTimeout.EventTimeTimeout)


class PublishRevisions:
    """``foreachBatch`` handler of the second query: stores the batch's results and sends them to the result topic."""

    def __init__(self, work_dir: str, topic: str, size_s: int):
        self.work_dir, self.topic, self.size_s = work_dir, topic, size_s

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.work_dir}/results/batch={batch_id}"
        rows = windows.gate(batch.withColumn("sec_filled", windows.seconds_in(F.col("sec_mask"))))
        windows.finalize(rows, ma=self.size_s, extra=["revision"]).select(*arrival.REVISION_COLUMNS).write.mode(
            "overwrite").parquet(path)
        write_topic(results.encode_results(batch.sparkSession.read.parquet(path), keep=["revision"]), self.topic,
                    "vwap.results", key=F.col("key"), order_by=["window_end_ms", "revision"])


def run_revisions(spark: SparkSession, topic_location: str, work_dir: str, result_topic: str,
                  size_s: int = arrival.SIZE_S, delay_ms: int = arrival.DELAY_MS,
                  lateness_ms: int = arrival.LATENESS_MS, publish=None) -> None:
    """Process everything available on the raw topic, then stop; the next call goes on from there.

    Results are kept in ``work_dir`` (see :func:`published_revisions`) and sent to ``result_topic``.
    A stop may fall anywhere: a query that runs a batch again writes the same rows in the same place.
    ``publish`` replaces the handler of results.
    """
    work_dir = work_dir.rstrip("/")
    judge = JudgeArrivals(work_dir, size_s, delay_ms, lateness_ms)
    (read_topic(spark, topic_location, stream=True).writeStream.foreachBatch(judge)
     .option("checkpointLocation", f"{work_dir}/arrivals_checkpoint").trigger(availableNow=True).start().awaitTermination())
    pairs = spark.readStream.schema(_schema(_PAIR)).parquet(f"{work_dir}/pairs")
    with rocksdb_state(spark):
        (revised_windows(pairs, delay_ms, lateness_ms).writeStream
         .foreachBatch(publish or PublishRevisions(work_dir, result_topic, size_s))
         .option("checkpointLocation", f"{work_dir}/windows_checkpoint").trigger(availableNow=True).start()
         .awaitTermination())


def published_revisions(spark: SparkSession, work_dir: str) -> DataFrame:
    """All results that :func:`run_revisions` has published from ``work_dir``."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/results").select(*arrival.REVISION_COLUMNS)
