"""Consume the result topic into the day-partitioned history table.

Each micro-batch decodes its messages, skips broken ones and fails when more
than ``max_broken`` of any ``BLOCK_MESSAGES`` consecutive ones are broken, so a flood
of bad messages stops the load instead of silently thinning the history. As the limit
holds for blocks of fixed size, a micro-batch can take many of them at once, and a
long topic needs few micro-batches. Rows are written below
``window_date=<day>/batch=<run>-<batch id>`` with dynamic partition
overwrite: a batch that runs again after a restart replaces exactly its own
files, so replays of a batch never duplicate rows, while replays present in
the topic itself are kept as the store keeps them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import history, results
from tickwise.sources.topic import read_topic, spread


BLOCK_MESSAGES = 5000  # consecutive messages that are judged together


class TooManyBrokenMessages(RuntimeError):
    """A block of messages held more broken ones than allowed."""


def numbered(messages: DataFrame) -> DataFrame:
    """Add the task that reads each message (``_task``) and the message's place there, from 0 (``_place``)."""
    task = F.spark_partition_id()
    return messages.select("*", task.alias("_task"), (
        F.monotonically_increasing_id() - F.shiftleft(task.cast("bigint"), 33)).alias("_place"))


def most_broken(decoded: DataFrame, block_messages: int = BLOCK_MESSAGES) -> int:
    """The largest number of broken messages in a block; blocks are cut in reading order, across tasks."""
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # one row per reading task
    starts = decoded.groupBy("_task").agg(F.count("*").alias("n")).select(
        "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    block = F.floor((F.col("_start") + F.col("_place")) / block_messages)
    return decoded.where("broken").join(F.broadcast(starts), "_task").groupBy(block).count().agg(F.max("count")).first()[0] or 0


def store_batch(rows: DataFrame, table_path: str, batch: str) -> None:
    """Add history rows under the name of their batch; storing a batch again replaces it."""
    (history.store_order(rows.withColumn("batch", F.lit(batch))).write.partitionBy("window_date", "batch")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path))


class HistoryLoadBatch:
    """``foreachBatch`` handler appending decoded results to the history table."""

    def __init__(self, table_path: str, run: str, max_broken: int = 100, tz: str = history.STORE_TZ,
                 block_messages: int = BLOCK_MESSAGES):
        self.table_path = table_path.rstrip("/")
        self.run = run
        self.max_broken = max_broken
        self.tz = tz
        self.block_messages = block_messages

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Decoded once and kept for the broken count and the write; a lost
        # block is recomputed from the micro-batch's own input.
        decoded = results.decode_results(
            spread(numbered(batch.select("key", "value", "partition", "offset", "timestamp")))).persist()
        try:
            broken = most_broken(decoded, self.block_messages)
            if broken > self.max_broken:
                raise TooManyBrokenMessages(
                    f"batch {batch_id} holds {broken} broken messages among {self.block_messages} (limit {self.max_broken})")
            parsed = decoded.where(~F.col("broken")).select(
                "partition", "offset", *results.parsed_result_columns())
            store_batch(history.history_rows(parsed, self.tz), self.table_path, f"{self.run}-{batch_id}")
        finally:
            decoded.unpersist()


def run_history_loader(spark: SparkSession, topic_location: str, table_path: str, checkpoint: str,
                       run: str = "load", max_broken: int = 100, max_files_per_batch: int | None = None):
    """Load everything available on the result topic, then stop (restartable)."""
    history.init_history(spark, table_path)
    handler = HistoryLoadBatch(table_path, run, max_broken)
    options = {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else None
    query = (read_topic(spark, topic_location, stream=True, options=options).writeStream
             .foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler


def refill_history(spark: SparkSession, topic_location: str, folder: str, reset: bool = False,
                   max_broken: int = 100, max_files_per_batch: int | None = None) -> str:
    """Load a result topic from its first record into the table kept in ``folder``; returns the table's path.

    With ``reset`` the table starts empty (see :func:`tickwise.operators.history.open_history`);
    without it the rows are added to those it holds.
    """
    path, run = history.open_history(spark, folder, reset), uuid.uuid4().hex[:12]
    run_history_loader(spark, topic_location, path, f"{folder.rstrip('/')}/loads/{run}", run, max_broken,
                       max_files_per_batch)
    return path


def loaded_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The history table's rows (batch sub-partitions hidden)."""
    return spark.read.schema(f"{history.HISTORY_SCHEMA}, batch string").parquet(table_path).select(
        *history.HISTORY_COLUMNS)
