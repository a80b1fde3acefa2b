"""Sliding-window VWAP aggregation.

Each trade belongs to ``size / slide`` epoch-aligned windows ``[s, s + size)``.
Rather than copying every trade into each of its windows, trades are first
combined per (symbol, second) with map-side partial aggregation; each
per-second row is then copied into its windows and combined again. The
number of distinct seconds in a window (``sec_filled``) is the number of its
per-second rows, or, where a second can contribute several rows, the
population count of bit masks of second offsets -- both plain hash
aggregates that stay in whole-stage code generation. A busy symbol is spread
over many (symbol, second) and (symbol, window) keys, so no task holds it all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.decimals import NOTIONAL, VOLUME, vwap
from tickwise.functions.timecols import epoch_second, now_ms

RESULT_COLUMNS = [
    "symbol", "ma", "window_start_ms", "window_end_ms", "trade_count", "qty_sum", "vwap",
    "sec_filled", "event_min_ms", "event_max_ms", "emit_ms", "event_latency_ms",
    "first_ingest_latency_ms", "last_ingest_latency_ms",
]
PARTIAL_COLUMNS = ["notional_sum", "qty_sum", "trade_count", "event_min_ms", "event_max_ms",
                   "ingest_min_ms", "ingest_max_ms"]
MASK_S = 63  # seconds that one bigint of a mask holds


def bit(offset: Column) -> Column:
    """``1 << offset`` as bigint for offsets 0..62 (an exact power of two)."""
    return F.pow(F.lit(2.0), offset).cast("bigint")


def mask_words(size_s: int) -> range:
    """Places of the bigints in the mask of a window of ``size_s``."""
    return range(-(-size_s // MASK_S))


def seconds_mask(offset: Column, size_s: int) -> Column:
    """Mask of the second at ``offset`` in a window of ``size_s``: bigints of 63 seconds each."""
    offset = offset.cast("bigint")
    word, place = F.floor(offset / MASK_S), bit(F.pmod(offset, F.lit(MASK_S)))
    return F.array(*[F.when(word == i, place).otherwise(F.lit(0).cast("bigint")) for i in mask_words(size_s)])


def unite_masks(mask: Column, size_s: int, over: WindowSpec | None = None) -> Column:
    """The seconds set in any mask of a group, or of the rows of window ``over``."""
    words = [F.bit_or(mask[i]) for i in mask_words(size_s)]
    return F.array(*[w.over(over) if over is not None else w for w in words])


def seconds_in(mask: Column) -> Column:
    """Number of seconds set in a mask."""
    return F.aggregate(mask, F.lit(0), lambda n, word: n + F.bit_count(word))


def _priced() -> Column:
    return F.col("price").isNotNull() & F.col("quantity").isNotNull()


def second_partials(trades: DataFrame, keys: list = ()) -> DataFrame:
    """Partial aggregates per (keys, symbol, second).

    ``trades`` needs ``symbol, ts_ms, price, quantity, ingest_ms``. Only
    trades with both price and quantity enter the two sums; every trade is
    counted and bounds the times.
    """
    return trades.groupBy(*keys, "symbol", epoch_second(F.col("ts_ms")).alias("sec")).agg(
        F.sum(F.when(_priced(), F.col("price") * F.col("quantity"))).alias("notional_sum"),
        F.sum(F.when(_priced(), F.col("quantity"))).alias("qty_sum"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min("ts_ms").alias("event_min_ms"),
        F.max("ts_ms").alias("event_max_ms"),
        F.min(F.when(F.col("ingest_ms") > 0, F.col("ingest_ms"))).alias("ingest_min_ms"),
        F.max(F.when(F.col("ingest_ms") > 0, F.col("ingest_ms"))).alias("ingest_max_ms"),
    )


def window_starts(sec: Column, size_s: int, slide_s: int, keep_from: Column | None = None) -> Column:
    """Array of the start seconds of the windows holding second ``sec``.

    ``keep_from`` (seconds) drops windows starting earlier, as lateness does.
    """
    last = sec - F.pmod(sec, F.lit(slide_s))
    first = last - F.lit(size_s - slide_s)
    if keep_from is not None:
        aligned = keep_from + F.pmod(F.lit(slide_s) - F.pmod(keep_from, F.lit(slide_s)), F.lit(slide_s))
        first = F.greatest(first, F.coalesce(aligned, first))
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_s).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>"))


def window_partials(per_second: DataFrame, size_s: int = 10, slide_s: int = 1, keys: list = (),
                    keep_from_col: str | None = None, unique_seconds: bool = True,
                    with_secs: bool = False, with_mask: bool = False) -> DataFrame:
    """Combine per-second partials into per-window partials.

    Output: ``keys, symbol, window_start_ms, window_end_ms`` and the partial
    columns, plus ``sec_filled`` (and ``secs``, the ascending distinct
    seconds, when ``with_secs``; ``sec_mask``, the seconds holding a trade
    as a :func:`seconds_mask`, when ``with_mask``). When a second may hold
    several rows (``unique_seconds=False``), distinct seconds come from the
    mask.
    """
    keep = F.col(keep_from_col) if keep_from_col else None
    exploded = per_second.withColumn("start_s", F.explode(window_starts(F.col("sec"), size_s, slide_s, keep)))
    aggs = [
        F.sum("notional_sum").alias("notional_sum"),
        F.sum("qty_sum").alias("qty_sum"),
        F.sum("trade_count").alias("trade_count"),
        F.min("event_min_ms").alias("event_min_ms"),
        F.max("event_max_ms").alias("event_max_ms"),
        F.min("ingest_min_ms").alias("ingest_min_ms"),
        F.max("ingest_max_ms").alias("ingest_max_ms"),
    ]
    if with_secs:
        aggs.append(F.array_sort(F.collect_set("sec")).alias("secs"))
    use_mask = with_mask or not (unique_seconds or with_secs)
    if use_mask:
        aggs.append(unite_masks(seconds_mask(F.col("sec") - F.col("start_s"), size_s), size_s).alias("sec_mask"))
    elif not with_secs:
        aggs.append(F.count(F.lit(1)).cast("int").alias("sec_filled"))
    out = exploded.groupBy(*keys, "symbol", "start_s").agg(*aggs)
    if with_secs:
        out = out.withColumn("sec_filled", F.size("secs"))
    elif use_mask:
        out = out.withColumn("sec_filled", seconds_in(F.col("sec_mask")))
    return out.select(
        *keys, "symbol",
        (F.col("start_s") * 1000).alias("window_start_ms"),
        ((F.col("start_s") + size_s) * 1000).alias("window_end_ms"),
        F.coalesce("notional_sum", F.lit(0)).cast(NOTIONAL).alias("notional_sum"),
        F.coalesce("qty_sum", F.lit(0)).cast(VOLUME).alias("qty_sum"),
        "trade_count", "event_min_ms", "event_max_ms", "ingest_min_ms", "ingest_max_ms",
        "sec_filled", *(["secs"] if with_secs else []), *(["sec_mask"] if with_mask else []),
    )


def gate(windows: DataFrame, min_trades: int = 0, min_volume=0) -> DataFrame:
    """Suppress thin windows: keep ``trade_count >= min_trades`` and ``qty_sum >= min_volume``.

    The default volume gate of 0 still removes windows with negative volume.
    """
    from decimal import Decimal
    return windows.where((F.col("trade_count") >= F.lit(min_trades))
                         & (F.col("qty_sum") >= F.lit(Decimal(str(min_volume)))))


def finalize(windows: DataFrame, ma: int = 10, scale: int = 8, clock: Column | None = None,
             extra: list = ()) -> DataFrame:
    """Result rows from per-window partials: VWAP, coverage and latencies.

    ``emit_ms`` is the output time (``clock``, default the query's current
    time); latencies are measured against it and are -1 where no trade in the
    window carried an ingest stamp.
    """
    emit = clock if clock is not None else now_ms()
    return windows.withColumn("emit_ms", emit).select(
        *extra, "symbol", F.lit(ma).cast("int").alias("ma"), "window_start_ms", "window_end_ms",
        "trade_count", "qty_sum", vwap(F.col("notional_sum"), F.col("qty_sum"), scale).alias("vwap"),
        F.col("sec_filled").cast("int").alias("sec_filled"), "event_min_ms", "event_max_ms", "emit_ms",
        (F.col("emit_ms") - F.col("event_max_ms")).alias("event_latency_ms"),
        F.coalesce(F.col("emit_ms") - F.col("ingest_min_ms"), F.lit(-1).cast("bigint")).alias(
            "first_ingest_latency_ms"),
        F.coalesce(F.col("emit_ms") - F.col("ingest_max_ms"), F.lit(-1).cast("bigint")).alias(
            "last_ingest_latency_ms"),
    )


def sliding_vwap(trades: DataFrame, size_s: int = 10, slide_s: int = 1, min_trades: int = 0,
                 min_volume=0, scale: int = 8, clock: Column | None = None) -> DataFrame:
    """Sliding-window VWAP per symbol over a finite set of trades (no lateness).

    One row per (symbol, window) holding a trade and passing the gates.
    """
    windows = window_partials(second_partials(trades), size_s, slide_s)
    return finalize(gate(windows, min_trades, min_volume), ma=size_s, scale=scale, clock=clock)


def merge_partials(partials: DataFrame, size_s: int = 10, scale: int = 8) -> DataFrame:
    """Combine per-slice window partials into final rows.

    Sums and counts add, extremes combine and the seconds unite (as a bit
    mask); windows with negative merged volume are omitted.
    """
    none = F.array(*[F.lit(0).cast("bigint")] * len(mask_words(size_s)))
    mask = F.aggregate("secs", none, lambda seen, s: F.zip_with(
        seen, seconds_mask(s - F.col("window_start_ms") / 1000, size_s), lambda a, b: a.bitwiseOR(b)))
    merged = partials.withColumn("_mask", mask).groupBy("symbol", "window_start_ms", "window_end_ms").agg(
        F.sum("notional_sum").cast(NOTIONAL).alias("notional_sum"),
        F.sum("qty_sum").cast(VOLUME).alias("qty_sum"),
        F.sum("trade_count").alias("trade_count"),
        F.min("event_min_ms").alias("event_min_ms"),
        F.max("event_max_ms").alias("event_max_ms"),
        F.min("ingest_min_ms").alias("ingest_min_ms"),
        F.max("ingest_max_ms").alias("ingest_max_ms"),
        seconds_in(unite_masks(F.col("_mask"), size_s)).alias("sec_filled"),
    )
    return gate(merged).select(
        "symbol", "window_start_ms", "window_end_ms", "trade_count", "qty_sum",
        vwap(F.col("notional_sum"), F.col("qty_sum"), scale).alias("vwap"), "sec_filled",
        "event_min_ms", "event_max_ms", "ingest_min_ms", "ingest_max_ms")
