"""Streaming VWAP over several feeds of one market, each with its own progress.

Windows close by the slowest feed, so that a delayed feed's trades still count. A
feed without trades for a while is silent and no longer holds back the others; if all
are silent, the most advanced one decides. Progress is judged between micro-batches,
which should therefore be short; later trades of a batch never close a window on its
earlier ones, so a result always covers the first trades of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.topic import read_topic
from tickwise.streaming.vwap_stream import ExactVwapBatch

SILENT_MS = 30_000
_PROGRESS = "topic string, high_ms bigint, last_ms bigint"


def as_topic(records: DataFrame, relayed: DataFrame) -> DataFrame:
    """Records of the raw trade topic and frames from the relay as one topic; ``topic`` names the feed."""
    frames = relayed.select(
        F.lit(None).cast("binary").alias("key"), F.col("frame").cast("binary").alias("value"), F.lit("relay").alias("topic"),
        F.lit(0).alias("partition"), F.col("frame_seq").alias("offset"), F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    return records.select(*frames.columns).unionByName(frames)


def silence(records: DataFrame, after_ms: int = SILENT_MS) -> DataFrame:
    """An empty record that arrives more than ``after_ms`` after all ``records``: it only tells that time has passed."""
    last = records.agg(F.max(F.unix_millis("timestamp")).alias("ms")).where("ms is not null")
    return last.select(
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("silence").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.timestamp_millis(F.col("ms") + after_ms + 1).alias("timestamp"), F.lit(0).alias("timestampType"))


class FeedsVwapBatch(ExactVwapBatch):
    """The streaming VWAP job with one high-water mark per feed (column ``topic``), kept per batch id like its other state."""

    silent_ms = SILENT_MS

    def _judge(self, decoded: DataFrame, high_water: int | None, batch_max: int | None,
               batch_id: int) -> tuple[DataFrame, int | None]:
        spark, folder = decoded.sparkSession, f"{self.work_dir}/feeds"
        good = F.col("reason").isNull()
        new = decoded.where(good).groupBy("topic").agg(
            F.max("ts_ms").alias("high_ms"), F.max("ingest_ms").alias("last_ms"))
        old = spark.read.schema(_PROGRESS).parquet(f"{folder}/batch={batch_id - 1}") if batch_id else new.limit(0)
        # one row per feed
        new.unionByName(old).groupBy("topic").agg(F.max("high_ms").alias("high_ms"), F.max("last_ms").alias("last_ms")).write.mode(
            "overwrite").parquet(f"{folder}/batch={batch_id}")
        progress = spark.read.schema(_PROGRESS).parquet(f"{folder}/batch={batch_id}").collect()
        now = max([decoded.agg(F.max("ingest_ms")).first()[0] or 0, *(p.last_ms for p in progress)])
        live = [p.high_ms for p in progress if now - p.last_ms <= self.silent_ms]
        reached = min(live) if live else max((p.high_ms for p in progress), default=None)
        mark = max((m for m in (high_water, reached) if m is not None), default=None)
        return decoded.where(good).withColumn("prior_max_ms", F.lit(high_water).cast("bigint")), mark


def run_feeds(spark: SparkSession, location: str, work_dir: str, result_topic: str, **settings) -> None:
    """Process everything available of all feeds, then stop (restartable); ``settings`` are those of the VWAP job."""
    (read_topic(spark, location, stream=True).writeStream.foreachBatch(FeedsVwapBatch(work_dir, result_topic, **settings))
     .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start().awaitTermination())
