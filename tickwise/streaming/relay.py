"""Publish the relay's frames live, leaving out trades that a reconnect delivers again.

Published trades are remembered in Spark's keyed state by a digest of their text,
for as long as the raw topic keeps its records, and forgotten after that. Frames are
dealt to a fixed number of buckets by digest, so busy symbols are spread and copies
of a frame meet; within a bucket they are judged in the order they were received.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.operators.trades import decode_frame, sole_frame
from tickwise.session import rocksdb_state
from tickwise.sources.topic import write_topic

RETENTION_S = 300
BUCKETS = 1024
FRAME_SCHEMA = "frame_seq bigint, connection string, received_at timestamp, frame string"


def _unless_repeated(retention_us: int):
    """State function of one bucket: frames in, those to publish out."""

    def run(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        published = {bytes(d): at for d, at in state.get[0]} if state.exists else {}
        frames = pd.concat(list(batches)).sort_values("frame_seq")
        keep, latest = [], 0
        for digest, at in zip(frames["digest"], frames["at"].tolist()):
            latest = at
            before = published.get(digest) if digest is not None else None
            keep.append(before is None or at - before > retention_us)
            if keep[-1] and digest is not None:
                published[digest] = at
        state.update(([(d, at) for d, at in published.items() if latest - at <= retention_us],))
        state.setTimeoutTimestamp(max((latest + retention_us) // 1000, state.getCurrentWatermarkMs()) + 1)
        yield frames.loc[keep, ["frame_seq", "value"]]

    return run


def first_deliveries(frames: DataFrame, retention_s: int = RETENTION_S, buckets: int = BUCKETS) -> DataFrame:
    """``frame_seq, value`` of a stream of relay frames without repeated trades.

    A trade frame is left out if one with the same text was published at most
    ``retention_s`` before it. All other frames are published each time. Frames must
    arrive in the order of ``received_at``, give or take a minute.
    """
    text = F.col("frame")
    parsed = frames.select("frame_seq", "received_at", "frame", F.inline(F.array(F.struct(
        (sole_frame(decode_frame(text))["event_type"] == "trade").alias("is_trade")))))
    keyed = parsed.select(
        "frame_seq", text.cast("binary").alias("value"), "received_at", F.unix_micros("received_at").alias("at"),
        F.when(F.col("is_trade"), F.unhex(F.sha2(text, 256))).alias("digest"),
        F.pmod(F.xxhash64(text), F.lit(buckets)).alias("bucket"))
    return keyed.withWatermark("received_at", "1 minute").groupBy("bucket").applyInPandasWithState(
        _unless_repeated(retention_s * 1_000_000), "frame_seq bigint, value binary",
        "published array<struct<digest: binary, at: bigint>>", "append", GroupStateTimeout.EventTimeTimeout)


class PublishFrames:
    """``foreachBatch`` handler: keeps the batch's messages under its id and sends them to the raw trade topic."""

    def __init__(self, work_dir: str, topic: str):
        self.work_dir, self.topic = work_dir.rstrip("/"), topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.work_dir}/published/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        write_topic(batch.sparkSession.read.parquet(path), self.topic, "trades.raw", order_by=["frame_seq"])


def run_relay(spark: SparkSession, captured: str, work_dir: str, topic: str, publish=None) -> None:
    """Publish all frames captured so far (a growing Parquet folder), then stop; the next call goes on from there.

    ``publish`` replaces the handler of messages.
    """
    work_dir = work_dir.rstrip("/")
    with rocksdb_state(spark):
        query = (first_deliveries(spark.readStream.schema(FRAME_SCHEMA).parquet(captured)).writeStream
                 .foreachBatch(publish or PublishFrames(work_dir, topic))
                 .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()


def published_frames(spark: SparkSession, work_dir: str) -> DataFrame:
    """All messages that :func:`run_relay` has published from ``work_dir``: ``frame_seq, key, value``."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/published").select(
        "frame_seq", F.lit(None).cast("binary").alias("key"), "value")
