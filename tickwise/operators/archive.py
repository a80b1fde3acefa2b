"""A day-partitioned archive of trades, each kept once, with bad records set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import local_date
from tickwise.operators.history import STORE_TZ
from tickwise.operators.trades import TRADE_COLUMNS, decode_records, trade_dedup
from tickwise.session import materialize, path_exists
from tickwise.sources.topic import utf8_text

TRADE_SCHEMA = (
    "partition int, offset bigint, event_type string, event_time_ms bigint, symbol string, trade_id bigint, "
    "price decimal(18,8), quantity decimal(18,8), trade_time_ms bigint, is_buyer_maker boolean, "
    "ignore_flag boolean, ts_ms bigint, ingest_ms bigint, trade_date date")
BAD_SCHEMA = "partition int, offset bigint, timestamp timestamp, reason string, value_text string"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived trades, with ``trade_date``, their local day."""
    return spark.read.schema(TRADE_SCHEMA).parquet(f"{folder}/trades").select(*TRADE_COLUMNS, "trade_date")


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """The bad records of all loads, with the reason why they are no trades."""
    return spark.read.schema(BAD_SCHEMA).parquet(f"{folder}/bad_records")


def archive_trades(records: DataFrame, folder: str, tz: str = STORE_TZ) -> None:
    """Add the trades of ``records`` that the archive lacks, and set its bad records aside.

    Loads follow arrival order; loading records again, as after a crash, adds
    nothing. A trade with an id is known by symbol, event type and id, any other
    record by its place in the topic. Trades go to ``trades``, partitioned by
    ``trade_date``, and bad records with their reason to ``bad_records``.
    """
    spark = records.sparkSession
    bad_text = F.when(F.col("reason").isNotNull(), utf8_text(F.col("value"))).alias("value_text")
    decoded = materialize(decode_records(records.select("partition", "offset", "timestamp", "value")).select(
        "partition", "offset", "timestamp", "reason", bad_text, *TRADE_COLUMNS[2:-1],
        F.unix_millis("timestamp").alias("ingest_ms")), "decoded")
    fresh = trade_dedup(decoded.where("reason is null").select(*TRADE_COLUMNS))
    bad = decoded.where("reason is not null").select("partition", "offset", "timestamp", "reason", "value_text")
    if path_exists(spark, f"{folder}/trades"):
        own_place = F.when(F.col("trade_id") <= 0, F.struct("partition", "offset"))
        known = read_archive(spark, folder).select(
            F.col("symbol").alias("_symbol"), F.col("trade_id").alias("_id"), F.col("event_type").alias("_type"),
            own_place.alias("_known_place"))
        fresh = fresh.withColumn("_place", own_place).join(
            known, (F.col("symbol") == F.col("_symbol")) & (F.col("trade_id") == F.col("_id"))
            & F.col("event_type").eqNullSafe(F.col("_type")) & F.col("_place").eqNullSafe(F.col("_known_place")),
            "left_anti").drop("_place")
    if path_exists(spark, f"{folder}/bad_records"):
        bad = bad.join(read_set_aside(spark, folder).select("partition", "offset"), ["partition", "offset"], "left_anti")
    day = local_date(spark, F.timestamp_millis("ts_ms"), tz)
    (fresh.withColumn("trade_date", day).repartitionByRange("trade_date", "symbol", "ts_ms")
     .sortWithinPartitions("trade_date", "symbol", "ts_ms")
     .write.mode("append").partitionBy("trade_date").parquet(f"{folder}/trades"))
    bad.write.mode("append").parquet(f"{folder}/bad_records")
