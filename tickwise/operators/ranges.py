"""Sums and VWAPs over any time ranges, however many and however long.

A range's sum is the difference of two running totals, so a range costs two look-ups
whatever its length. Running totals are taken per minute and added to the total of all
earlier minutes, so no task orders more than one minute of an instrument's trades.
Markouts look ahead from every trade and take them over longer spans (:func:`trade_markouts`).
Sums are exact decimals, which makes their differences exact too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.decimals import VOLUME, vwap
from tickwise.functions.timecols import floor_div
from tickwise.session import materialize

# One digit is left free in each type, so that adding or subtracting two sums keeps all places.
SUMS = {"notional_sum": "decimal(37,16)", "qty_sum": VOLUME, "trade_count": "bigint"}
_MINUTE_MS = 60_000


def sums_by_time(trades: DataFrame) -> DataFrame:
    """Notional, volume and number of priced trades per symbol and millisecond, stored for repeated use."""
    priced = trades.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    return materialize(priced.groupBy("symbol", "ts_ms").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("notional_sum"), F.sum("quantity").alias("qty_sum"),
        F.count("*").alias("trade_count")), "sums_by_time")


def with_totals_until(points: DataFrame, sums: DataFrame, at: str, prefix: str) -> DataFrame:
    """Add each symbol's totals of all trades up to and including the time ``at`` (epoch ms) of a point.

    ``sums`` comes from :func:`sums_by_time`; the new columns are :data:`SUMS` with
    ``prefix``. ``points`` has a ``symbol`` and is read twice, so it should be a stored table.
    """
    rows = sums.withColumnRenamed("ts_ms", "_at").unionByName(
        points.select("symbol", F.col(at).alias("_at"), F.struct("*").alias("_point")), allowMissingColumns=True
    ).withColumn("_minute", floor_div(F.col("_at"), _MINUTE_MS))
    earlier = Window.partitionBy("symbol").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("symbol", "_minute").agg(*[F.sum(s).alias(s) for s in SUMS]).select(
        "symbol", "_minute", *[F.sum(s).over(earlier).alias(f"_{s}") for s in SUMS])
    within = Window.partitionBy("symbol", "_minute").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select("symbol", "_minute", "_point", *[F.sum(s).over(within).alias(s) for s in SUMS])
    number = lambda s, kind: F.coalesce(F.col(s), F.lit(0)).cast(kind)
    return running.where("_point is not null").join(before, ["symbol", "_minute"]).select(
        "_point.*", *[(number(s, kind) + number(f"_{s}", kind)).cast(kind).alias(prefix + s)
                        for s, kind in SUMS.items()])


def with_range_sums(points: DataFrame, sums: DataFrame, after: str, until: str) -> DataFrame:
    """Add :data:`SUMS` of each point's symbol over the trades later than ``after`` and not later than ``until``."""
    started = materialize(with_totals_until(points, sums, after, "_from_"), "range_starts")
    return with_totals_until(started, sums, until, "_to_").select(
        *points.columns, *[(F.col(f"_to_{s}") - F.col(f"_from_{s}")).alias(s) for s in SUMS])


def range_vwaps(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    """VWAP, volume and number of priced trades for each row of ``ranges``: ``symbol, after_ms, until_ms``.

    A range leaves out its start and includes its end. Rows without trades get 0 and a NULL VWAP.
    """
    found = with_range_sums(materialize(ranges, "ranges"), sums_by_time(trades), "after_ms", "until_ms")
    return found.select(*ranges.columns, "trade_count", "qty_sum", vwap(F.col("notional_sum"), F.col("qty_sum")).alias("vwap"))


HORIZONS_S = (1, 10, 60, 300, 1800)


def trade_markouts(trades: DataFrame, horizons_s: tuple[int, ...] = HORIZONS_S) -> DataFrame:
    """How far the market moved with a trade's initiator after the trade, per symbol, side and horizon.

    The move is the VWAP of the horizon's trades against the trade's price, in hundredths of a
    percent; positive if a buyer bought before a rise or a seller sold before a fall. Trades
    count where their horizon holds another trade and ends within the data. ``trades`` holds
    each trade once; those without a positive price and quantity are ignored.

    Trades of a symbol, millisecond and side share their horizons, so they are added up first.
    Time is cut into spans as long as the longest horizon, and running totals are taken over a
    span and the next one. So a task never orders more rows than two spans have milliseconds and
    sides, however busy a symbol is.
    """
    side = F.when(F.col("is_buyer_maker"), "sell").otherwise("buy").alias("side")
    moments = materialize(trades.where("price > 0 and quantity > 0").groupBy("symbol", "ts_ms", side).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("notional_sum"), F.sum("quantity").alias("qty_sum"),
        F.count("*").alias("trades"), F.sum(1 / F.col("price").cast("double")).alias("inverse_sum")), "markout_moments")
    last = F.lit(moments.agg(F.max("ts_ms")).first()[0])
    own_span = floor_div(F.col("ts_ms"), 1000 * max(horizons_s))
    spans = moments.withColumn("_span", F.explode(F.array(own_span - 1, own_span)))
    until = lambda horizon_s: Window.partitionBy("symbol", "_span").orderBy("ts_ms").rangeBetween(
        Window.unboundedPreceding, 1000 * horizon_s)
    running = spans.withColumn("_total", F.struct(*[
        F.sum(s).over(until(0)).cast(SUMS[s]).alias(s) for s in ("notional_sum", "qty_sum")]))
    totals = running.select("*", *[F.last("_total").over(until(h)).alias(f"_total_{h}") for h in horizons_s])
    gathered = lambda s, horizon_s: (F.col(f"_total_{horizon_s}.{s}") - F.col(f"_total.{s}")).cast("double")
    found = totals.where(F.col("_span") == own_span).select(
        "symbol", "side", "ts_ms", "trades", "inverse_sum", F.col("qty_sum").cast("double").alias("volume"),
        F.col("notional_sum").cast("double").alias("weight"), F.inline(F.array(*[F.struct(
            F.lit(h).alias("horizon_s"), gathered("notional_sum", h).alias("_notional"), gathered("qty_sum", h).alias("_qty"))
            for h in horizons_s]))).where((F.col("_qty") > 0) & (F.col("ts_ms") + 1000 * F.col("horizon_s") <= last))
    vwap_after = F.col("_notional") / F.col("_qty")
    scale = F.when(F.col("side") == "sell", -10_000).otherwise(10_000)
    # sums of (vwap - price) / price over a row's trades, plain and weighted by price * quantity
    return found.groupBy("symbol", "side", "horizon_s").agg(
        F.sum("trades").alias("trades"),
        (F.sum(scale * (vwap_after * F.col("inverse_sum") - F.col("trades"))) / F.sum("trades")).alias("mean_move"),
        (F.sum(scale * (vwap_after * F.col("volume") - F.col("weight"))) / F.sum("weight")).alias("weighted_move"))
