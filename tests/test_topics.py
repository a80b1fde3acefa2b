"""Topics written as Parquet folders read back exactly, in order."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Window

from tests.conftest import data_dir
from tickwise.operators import results, windows
from tickwise.plans import jobs
from tickwise.session import setting
from tickwise.sources.topic import BATCH_SPLITS_PER_CORE, read_topic, spread, write_topic


def test_unkeyed_frames_read_back_in_sequence(spark, tmp_path):
    frames = jobs.table(spark, data_dir("sf0.001"), "relay_frames")
    topic = str(tmp_path / "raw")
    write_topic(frames.select("frame_seq", F.col("frame").cast("binary").alias("value")), topic, "trades.raw",
                order_by=["frame_seq"], partitions=3)
    back = read_topic(spark, topic).orderBy("partition", "offset").collect()
    sent = frames.orderBy("frame_seq").collect()
    assert [bytes(r["value"]) for r in back] == [r["frame"].encode("utf-8") for r in sent]
    assert all(r["key"] is None for r in back)
    assert len({(r["partition"], r["offset"]) for r in back}) == len(back)


def test_second_write_continues_offsets(spark, tmp_path):
    df = spark.createDataFrame([(i, f"m{i}".encode()) for i in range(10)], "n int, value binary")
    topic = str(tmp_path / "t")
    write_topic(df, topic, "x", order_by=["n"], partitions=2)
    write_topic(df, topic, "x", order_by=["n"], partitions=2)
    back = read_topic(spark, topic)
    assert back.count() == 20
    assert back.select("partition", "offset").distinct().count() == 20


def test_result_keys_stay_in_one_partition_in_window_order(spark, tmp_path):
    rows = windows.sliding_vwap(jobs.parsed_trades(spark, data_dir("sf0.001")))
    topic = str(tmp_path / "results")
    write_topic(results.encode_results(rows), topic, "vwap.results", key=F.col("key"),
                order_by=["window_end_ms"], partitions=4)
    back = read_topic(spark, topic)
    assert back.count() == rows.count()
    assert back.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    parsed = results.parse_results(back)
    w = Window.partitionBy("partition").orderBy("offset")
    ordered = parsed.withColumn("prev_key", F.lag("key_text").over(w)).withColumn(
        "prev_end", F.lag("windowEnd").over(w))
    assert ordered.where((F.col("prev_key") == F.col("key_text")) & (F.col("prev_end") > F.col("windowEnd"))).count() == 0


def test_latest_stream_reads_only_new_records(spark, tmp_path):
    topic = str(tmp_path / "live")
    old = spark.createDataFrame([(i, f"old{i}".encode()) for i in range(5)], "n int, value binary")
    write_topic(old.withColumn("timestamp", F.timestamp_millis(F.lit(1_000_000_000_000))), topic, "x",
                order_by=["n"], partitions=1)
    query = (read_topic(spark, topic, start="latest", stream=True, start_folder=str(tmp_path / "job")).writeStream.format("memory")
             .queryName("latest_only").start())
    try:
        query.processAllAvailable()
        new = spark.createDataFrame([(i, f"new{i}".encode()) for i in range(3)], "n int, value binary")
        write_topic(new, topic, "x", order_by=["n"], partitions=1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(bytes(r["value"]).decode() for r in spark.table("latest_only").collect())
    assert got == ["new0", "new1", "new2"]


def test_latest_stream_keeps_records_added_while_stopped(spark, tmp_path):
    topic, job, out = str(tmp_path / "live"), str(tmp_path / "job"), str(tmp_path / "out")

    def send(*texts):
        write_topic(spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "n int, value binary"),
                    topic, "x", order_by=["n"], partitions=1)

    def run():
        (read_topic(spark, topic, start="latest", stream=True, start_folder=job).select("value_text").writeStream
         .option("checkpointLocation", job).trigger(availableNow=True).start(out).awaitTermination())

    send("old")
    run()
    send("while stopped")
    run()
    send("later")
    run()
    got = spark.read.schema("value_text string").parquet(out)
    assert sorted(r[0] for r in got.collect()) == ["later", "while stopped"]


def test_one_large_row_group_is_dealt_over_the_cluster(spark, tmp_path):
    path = str(tmp_path / "capture")
    spark.range(0, 40_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("value")).write.parquet(path)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "400k"):
        read = spark.read.parquet(path)
        cores = spark.sparkContext.defaultParallelism
        # as many splits as cores, but a single one holds all rows
        assert read.rdd.getNumPartitions() >= cores and read.select(F.spark_partition_id()).distinct().count() == 1
        tasks = spread(read, BATCH_SPLITS_PER_CORE).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 40_000
    assert max(t["count"] for t in tasks) < 40_000 / cores
