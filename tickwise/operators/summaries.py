"""Activity over any time span, from small stored summaries instead of the trades.

A summary covers one symbol and one minute: the number of trades, a sketch of the
distinct trades, and a bit per second that holds a trade. Summaries of disjoint
minutes and of different symbols combine without reading trades again, and none
outgrows the sketch's fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timecols import floor_div
from tickwise.operators.windows import bit

SKETCH_BITS = 14  # 16 KB at most; distinct counts are off by 0.8% as a rule, and nearly exact below a few thousand
SPANS_S = (300, 3600, 86_400)


def minute_summaries(trades: DataFrame) -> DataFrame:
    """One summary per symbol and UTC minute over the trades that have an id: ``symbol, minute_ms, trades, ids, seconds``."""
    second = floor_div(F.col("ts_ms"), 1000)
    return trades.where("trade_id > 0").groupBy("symbol", (floor_div(second, 60) * 60_000).alias("minute_ms")).agg(
        F.count("*").alias("trades"), F.hll_sketch_agg(F.xxhash64("symbol", "trade_id"), SKETCH_BITS).alias("ids"),
        F.bit_or(bit(F.pmod(second, F.lit(60)))).alias("seconds"))


def activity_rollup(summaries: DataFrame, spans_s: tuple[int, ...] = SPANS_S) -> DataFrame:
    """Trades, distinct trades and active seconds per span and symbol, and with a NULL symbol for all together.

    Spans start at multiples of their length in epoch time; lengths are whole minutes.
    The number of distinct trades is an estimate, the others are exact.
    """
    together = summaries.groupBy("minute_ms").agg(
        F.sum("trades").alias("trades"), F.hll_union_agg("ids").alias("ids"), F.bit_or("seconds").alias("seconds"))
    minutes = summaries.unionByName(together.withColumn("symbol", F.lit(None).cast("string")))
    spans = minutes.withColumn("span_s", F.explode(F.array(*map(F.lit, spans_s))))
    start = floor_div(F.col("minute_ms"), 1000 * F.col("span_s")) * 1000 * F.col("span_s")
    return spans.groupBy("span_s", start.cast("bigint").alias("start_ms"), "symbol").agg(
        F.sum("trades").alias("trades"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_trades"),
        F.sum(F.bit_count("seconds")).cast("bigint").alias("active_seconds"))
