"""Data-quality checks of the raw trade topic and the relay capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.analytics import with_previous
from tickwise.operators.trades import canonical_symbol, decode_frame, decode_records, sole_frame
from tickwise.session import materialize

OFFSET_BLOCK = 100_000  # offsets per block when scanning a partition in order
TRADE_ID_BLOCK = 1_000_000  # trade ids per block when scanning an instrument in order


def frame_quality_report(records: DataFrame) -> DataFrame:
    """Per symbol: bad, unpriced, odd-quantity, time-fallback, replayed and non-canonical frames.

    The group is the text of ``s`` when the frame is a JSON object with a
    non-null ``s``; all other frames share the NULL group. A replay is a
    record whose value bytes equal those of an earlier record; replays are
    counted per distinct value (count minus one), keyed by a SHA-256 digest
    so the shuffle carries 32 bytes instead of the frame.
    """
    decoded = decode_records(records.select("partition", "offset", "timestamp", "value"))
    frame = F.col("_frame")
    is_object = frame.isNotNull() & F.col("value").isNotNull()
    group = F.when(is_object, frame["symbol"])
    good = F.col("reason").isNull()
    typed = decoded.select(group.alias("symbol"), good.alias("_good"), "value", "price", "quantity", "trade_time_ms")
    price, qty, trade_time = F.col("price"), F.col("quantity"), F.col("trade_time_ms")
    flags = typed.select(
        F.col("symbol"), F.sha2(F.col("value"), 256).alias("_digest"),
        F.lit(1).alias("frames"),
        (~F.col("_good")).cast("int").alias("bad"),
        (F.col("_good") & (price.isNull() | qty.isNull())).cast("int").alias("unpriced"),
        (F.col("_good") & (qty <= 0)).cast("int").alias("non_positive_qty"),
        (F.col("_good") & (trade_time <= 0)).cast("int").alias("time_fallback"),
        (F.col("symbol").isNotNull() & (F.col("symbol") != canonical_symbol(F.col("symbol")))).cast("int")
        .alias("non_canonical"))
    sums = ["frames", "bad", "unpriced", "non_positive_qty", "time_fallback", "non_canonical"]
    per_value = flags.groupBy("symbol", "_digest").agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in sums])
    replays = F.when(F.col("_digest").isNotNull(), F.col("frames") - 1).otherwise(0)
    return per_value.groupBy("symbol").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums[:5]],
        F.sum(replays).cast("bigint").alias("replayed"),
        F.sum("non_canonical").cast("bigint").alias("non_canonical"))


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: offset range, record count, missing offsets and gap runs.

    Gaps are counted in order within blocks of offsets; a block that doesn't
    start right after the end of the partition's block before adds one more.
    """
    keys = ["topic", "partition"]
    within = Window.partitionBy(*keys, "_blk").orderBy("offset")
    offs = records.select(*keys, "offset", F.floor(F.col("offset") / block).alias("_blk"))
    step = F.col("offset") - F.lag("offset").over(within)
    blocks = offs.withColumn("_step", step).groupBy(*keys, "_blk").agg(
        F.min("offset").alias("_low"), F.max("offset").alias("_high"), F.count("*").alias("_n"),
        F.count(F.when(F.col("_step") > 1, True)).alias("_gaps"))
    before = F.lag("_high").over(Window.partitionBy(*keys).orderBy("_blk"))
    return blocks.withColumn("_jump", (F.col("_low") - before > 1).cast("long")).groupBy(*keys).agg(
        F.min("_low").alias("first_offset"), F.max("_high").alias("last_offset"), F.sum("_n").alias("records"),
        (F.max("_high") - F.min("_low") + 1 - F.sum("_n")).alias("missing"),
        (F.sum("_gaps") + F.coalesce(F.sum("_jump"), F.lit(0))).cast("bigint").alias("gaps"))


def missed_trades(trades: DataFrame, block: int = TRADE_ID_BLOCK) -> DataFrame:
    """Ranges of trade ids that an instrument lacks between its lowest and highest id.

    An exchange numbers an instrument's trades without gaps, whatever the
    spelling of its symbol. ``before_ms`` and ``after_ms`` are the times of the
    trades on either side, to ask the exchange for what lies between.
    """
    ids = trades.where("trade_id > 0").withColumn("instrument", canonical_symbol(F.col("symbol"))).where(
        "instrument <> ''").groupBy("instrument", "trade_id").agg(F.min("ts_ms").alias("after_ms"))
    prev = with_previous(ids, ["instrument"], "trade_id", ["after_ms"], F.floor(F.col("trade_id") / block))
    return prev.where("trade_id - prev_trade_id > 1").select(
        "instrument", (F.col("prev_trade_id") + 1).alias("first_missing"), (F.col("trade_id") - 1).alias("last_missing"),
        (F.col("trade_id") - F.col("prev_trade_id") - 1).alias("missing"), F.col("prev_after_ms").alias("before_ms"), "after_ms")


def out_of_order_report(trades: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: trades arriving with an event time below an earlier one, and how deep.

    The running maximum over a partition's offsets is taken per block of
    offsets; each block adds the maximum of the partition's earlier blocks.
    """
    blocked = materialize(trades.select("partition", "offset", "ts_ms", F.floor(F.col("offset") / block).alias("_blk")),
                          "arrivals")
    inner = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ranked = blocked.withColumn("_prior", F.max("ts_ms").over(inner))
    blocks = blocked.groupBy("partition", "_blk").agg(F.max("ts_ms").alias("_bmax"))
    earlier = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("partition", "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    marked = ranked.join(carry, ["partition", "_blk"], "left").withColumn(
        "_m", F.greatest("_prior", "_carry"))
    depth = F.col("_m") - F.col("ts_ms")
    late = F.col("_m").isNotNull() & (depth > 0)
    return marked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(late, True)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, depth)), F.lit(0)).cast("bigint").alias("max_depth_ms"),
        F.count(F.when(late & (depth > 3000), True)).alias("beyond_3s"))


def relay_reconnect_repeats(frames: DataFrame) -> DataFrame:
    """Trade frames received again after a reconnect, with the first copy's position.

    Trade frames are parsed once and known by a digest from then on. The earliest
    copy of each comes from a min-struct aggregate (map-side combined), and only
    frames with several copies are joined.
    """
    decoded = frames.select("frame_seq", "connection", "frame", F.inline(F.array(F.struct(
        decode_frame(F.col("frame")).alias("_f")))))
    trades = materialize(decoded.where(sole_frame(F.col("_f"))["event_type"] == F.lit("trade")).select(
        "frame_seq", "connection", F.sha2("frame", 256).alias("_digest")), "relayed")
    first = trades.groupBy("_digest").agg(F.min(F.struct("frame_seq", "connection")).alias("_first"),
                                          F.count("*").alias("_copies")).where("_copies > 1")
    return trades.join(first, "_digest").where(F.col("frame_seq") > F.col("_first.frame_seq")).select(
        "frame_seq", "connection", F.col("_first.frame_seq").alias("first_seq"),
        F.col("_first.connection").alias("first_connection"))
