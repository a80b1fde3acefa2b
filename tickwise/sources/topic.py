"""Read and write message topics.

A topic is either a Kafka topic (``kafka://host:port/topic``) or a folder of
Parquet files holding records with Kafka's message schema (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), which is how captured topics are replayed. Both read the
same way, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import path_exists

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

BATCH_SPLITS_PER_CORE = 3  # a micro-batch's files differ in size, and decoding waits for its largest share


def _kafka(location: str) -> tuple[str, str] | None:
    if location.startswith("kafka://"):
        rest = location[len("kafka://"):]
        servers, _, topic = rest.partition("/")
        return servers, topic
    return None


def utf8_text(binary: Column) -> Column:
    """Binary as UTF-8 text with invalid bytes replaced; NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def spread(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Spread a batch read over the cluster when its scan yields too few splits.

    A capture stored as one large Parquet row group is read by a single
    task, which would then parse every frame alone. Only in that case are
    the records dealt round-robin over ``splits_per_core`` tasks for each core; a
    scan that already has as many splits is left as it is, so large inputs never pay
    an extra shuffle. With one split per core, some may still hold far more records
    than others, or all of them; more splits per core even that out.
    """
    try:
        target = splits_per_core * df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return df
    return df.repartition(target) if splits < target else df


def read_topic(spark: SparkSession, location: str, start: str = "earliest", stream: bool = False,
               max_records_per_batch: int | None = None, options: dict | None = None,
               start_folder: str | None = None) -> DataFrame:
    """Records of a topic with the message schema plus ``value_text``.

    ``start='earliest'`` reads every record; ``'latest'`` only records added
    after the job first starts. Nothing is parsed, trimmed or dropped. For a
    Parquet topic, ``'latest'`` needs ``start_folder``, normally the job's
    checkpoint folder: the start position is written there once, so records
    added while the job is stopped arrive after its restart.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    kafka = _kafka(location)
    if kafka:
        servers, topic = kafka
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", start))
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        if max_records_per_batch and stream:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load()
    else:
        if stream:
            reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
            for k, v in (options or {}).items():
                reader = reader.option(k, v)
            df = reader.load(location)
        else:
            df = spread(spark.read.parquet(location))
        if start == "latest":
            if start_folder is None:
                raise ValueError("start='latest' on a Parquet topic needs start_folder")
            # One row per topic partition, so the broadcast is bounded by the partition count.
            starts = F.broadcast(_start_offsets(spark, location, start_folder))
            df = df.join(starts, "partition", "left").where(
                F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return df.select("key", "value", "topic", "partition", "offset", "timestamp",
                     utf8_text(F.col("value")).alias("value_text"))


def _start_offsets(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """First offset to read per partition: the topic's end when the job first started."""
    path = f"{folder.rstrip('/')}/start_offsets"
    schema = "partition int, start_offset bigint"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if path_exists(spark, location):
            present = spark.read.schema(MESSAGE_SCHEMA).parquet(location)
            ends = present.groupBy("partition").agg((F.max("offset") + 1).alias("start_offset"))
        else:
            ends = spark.createDataFrame([], schema)
        ends.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_topic(messages: DataFrame, location: str, topic: str, key: Column | None = None,
                order_by: list[str] | None = None, partitions: int | None = None,
                options: dict | None = None) -> None:
    """Send ``messages`` (``value`` binary, optional ``timestamp``) to a topic.

    Keyed messages are hash-partitioned by key, so one key's messages stay in
    one partition and, sorted by ``order_by``, in order. Unkeyed messages are
    range-partitioned on ``order_by`` so each partition receives a contiguous,
    ordered run. For a Parquet-backed topic the writing task assigns the
    partition number and increasing offsets, like a broker would.
    """
    order_by = order_by or []
    spark = messages.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    keyed = key is not None
    df = messages.withColumn("key", key) if keyed else messages.withColumn("key", F.lit(None).cast("binary"))
    if keyed:
        df = df.repartition(n, "key").sortWithinPartitions("key", *order_by)
    elif order_by:
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    kafka = _kafka(location)
    if kafka:
        servers, kafka_topic = kafka
        writer = (df.select("key", "value").write.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", kafka_topic)
                  .option("kafka.acks", "all").option("kafka.compression.type", "zstd")
                  .option("kafka.linger.ms", "10").option("kafka.batch.size", "32768"))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    # monotonically_increasing_id packs (task partition << 33) + row index.
    pid = F.spark_partition_id()
    row_index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    records = df.select(
        "key", "value", F.lit(topic).alias("topic"), pid.alias("partition"),
        row_index.alias("offset_in_batch"),
        (F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    base = _next_offsets(spark, location)
    if base is not None:
        records = records.join(F.broadcast(base), "partition", "left").withColumn(
            "offset", F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("offset_in_batch"))
    else:
        records = records.withColumn("offset", F.col("offset_in_batch"))
    written = records.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType").persist()
    try:
        written.write.mode("append").parquet(location)
        # The next free offset per partition, kept beside the data in a
        # hidden folder so the next write never scans the topic itself.
        marker = written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        marker.write.mode("append").parquet(f"{location.rstrip('/')}/{_OFFSETS}")
    finally:
        written.unpersist()


_OFFSETS = "_offsets"


def _next_offsets(spark: SparkSession, location: str) -> DataFrame | None:
    """Next free offset per partition of a Parquet topic, from its offset markers.

    One row per topic partition, so the broadcast is bounded by the
    partition count.
    """
    path = f"{location.rstrip('/')}/{_OFFSETS}"
    if not path_exists(spark, path):
        return None
    markers = spark.read.schema("partition int, next_offset bigint").parquet(path)
    return markers.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
