"""Trade analytics over parsed trades: activity, rankings, gaps, bands, returns.

Anything that needs an order within a symbol runs on per-second or
per-minute aggregates, never on raw trades: a symbol carrying a large share
of all trades still yields at most one row per second of the time it spans,
so its ordered partitions stay bounded by time, not by trade count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.decimals import NOTIONAL, VOLUME, vwap
from tickwise.functions.timecols import (MS_PER_HOUR, MS_PER_MINUTE, epoch_second, floor_to, local_date,
                                         utc_hour)
from tickwise.session import materialize

STORE_TZ = "Europe/Copenhagen"


DAY_MS = 86_400_000


def with_previous(df: DataFrame, keys: list[str], order: str, cols: list[str], chunk: Column,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` for ``order`` and each of ``cols``: the previous row per ``keys`` in ``order``.

    Rows are ordered within (keys, chunk) partitions, so no task holds a
    key's whole history; the first row of a chunk takes the last row of the
    key's previous non-empty chunk from a table with one row per chunk.
    ``df``, read twice, is written out first: what it derives from runs once.
    """
    fields = [order, *cols]
    x = materialize(df, "ordered").withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    x = x.select("*", F.lag(F.struct(*fields)).over(w).alias("_prev"))
    lasts = x.groupBy(*keys, "_chunk").agg(F.max(F.struct(*fields)).alias("_last"))
    carry = lasts.select(*keys, "_chunk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))
                         .alias("_carry"))
    joined = x.join(carry, [*keys, "_chunk"], "left")
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")).otherwise(F.col("_carry"))
    return joined.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in fields])


def running_max(df: DataFrame, keys: list[str], order: str, value: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` per ``keys`` in ``order`` (current row included).

    Computed within (keys, chunk) partitions plus the maximum of earlier
    chunks, so no task holds a key's whole history. ``df`` is written out first.
    """
    x = materialize(df, "ordered").withColumn("_chunk", chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_in", F.max(value).over(inner))
    per_chunk = x.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    return x.join(carry, [*keys, "_chunk"], "left").select(*df.columns, F.greatest("_in", "_carry").alias(out))


def _priced() -> Column:
    return F.col("price").isNotNull() & F.col("quantity").isNotNull()


def _minute(ms: str = "ts_ms") -> Column:
    return floor_to(F.col(ms), MS_PER_MINUTE)


def symbol_activity(trades: DataFrame) -> DataFrame:
    """Per symbol totals: trades, priced trades, volume, notional, price range, maker share, time span."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(_priced(), True)).alias("priced"),
        F.coalesce(F.sum(F.when(_priced(), F.col("quantity"))), F.lit(0)).cast(VOLUME).alias("qty_sum"),
        F.coalesce(F.sum(F.when(_priced(), F.col("price") * F.col("quantity"))), F.lit(0)).cast(NOTIONAL)
        .alias("notional"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg(F.col("is_buyer_maker").cast("double")).alias("buyer_maker_share"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))


def top_symbols_by_notional(trades: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` symbols with most notional per UTC hour (ties: smaller symbol)."""
    per = trades.where(_priced()).groupBy(utc_hour(F.col("ts_ms")).alias("hour"), "symbol").agg(
        F.sum(F.col("price") * F.col("quantity")).cast(NOTIONAL).alias("notional"))
    w = Window.partitionBy("hour").orderBy(F.desc("notional"), F.asc("symbol"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour", F.col("rank").cast("int"), "symbol", "notional"))


def per_second(trades: DataFrame) -> DataFrame:
    """Per (symbol, second): trade count, first and last time, priced sums."""
    return trades.groupBy("symbol", epoch_second(F.col("ts_ms")).alias("sec")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
        F.sum(F.when(_priced(), F.col("quantity"))).alias("qty"),
        F.sum(F.when(_priced(), F.col("price") * F.col("quantity"))).alias("notional"))


def trade_gaps(trades: DataFrame, min_gap_ms: int = 10_000) -> DataFrame:
    """Silent stretches longer than ``min_gap_ms`` between consecutive trade times.

    Gaps within one second are shorter than a second, so only the step from
    one occupied second's last trade to the next occupied second's first
    trade can qualify; the search runs on per-second rows, ordered per
    symbol and UTC day with the previous day's last second carried in.
    """
    if min_gap_ms < 1000:
        raise ValueError("gaps shorter than a second need the per-trade form")
    secs = per_second(trades)
    prev = with_previous(secs, ["symbol"], "sec", ["last_ms"], F.floor(F.col("sec") / 86_400))
    gaps = prev.where(F.col("first_ms") - F.col("prev_last_ms") > min_gap_ms)
    return gaps.select("symbol", F.col("prev_last_ms").alias("gap_start_ms"), F.col("first_ms").alias("gap_end_ms"),
                       (F.col("first_ms") - F.col("prev_last_ms")).alias("length_ms"))


def trade_bursts(trades: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """Bursts of trading: maximal runs whose consecutive trade times differ by less than ``gap_ms``.

    This is a session window with a ``gap_ms`` gap. A burst never splits a
    second (gaps inside a second are below 1 s), so sessions are found on
    per-second rows: a second opens a burst when the gap from the previous
    occupied second is at least ``gap_ms``, and every second belongs to the
    latest burst opened at or before it (a chunked running maximum).
    """
    if gap_ms < 1000:
        raise ValueError("gaps shorter than a second need the per-trade form")
    secs = per_second(trades)
    day = F.floor(F.col("sec") / 86_400)
    prev = with_previous(secs, ["symbol"], "sec", ["last_ms"], day)
    opens = prev.withColumn("_open", F.when(
        F.col("prev_last_ms").isNull() | (F.col("first_ms") - F.col("prev_last_ms") >= gap_ms), F.col("sec")))
    tagged = running_max(opens, ["symbol"], "sec", "_open", day, "_burst")
    bursts = tagged.groupBy("symbol", "_burst").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("_last"),
        F.sum("n").alias("trades"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast(VOLUME).alias("qty_sum"),
        F.coalesce(F.sum("notional"), F.lit(0)).cast(NOTIONAL).alias("_notional"))
    return bursts.select("symbol", "start_ms", (F.col("_last") + gap_ms).alias("end_ms"), "trades",
                         "qty_sum", vwap(F.col("_notional"), F.col("qty_sum")).alias("vwap"))


def price_outliers(trades: DataFrame, vwap_rows: DataFrame, threshold: str = "0.05") -> DataFrame:
    """Trades priced more than ``threshold`` away from the VWAP of the window ending just after them."""
    ref_end = (epoch_second(F.col("ts_ms")) * 1000 + 1000).alias("window_end_ms")
    priced = trades.where(F.col("price").isNotNull()).select(
        "partition", "offset", "symbol", "ts_ms", "price", ref_end)
    ref = vwap_rows.where(F.col("vwap") > 0).select("symbol", "window_end_ms", "vwap")
    diff = F.col("price").cast("decimal(30,8)") - F.col("vwap").cast("decimal(30,8)")
    joined = priced.join(ref, ["symbol", "window_end_ms"])
    far = F.abs(diff) > F.lit(Decimal(threshold)) * F.col("vwap").cast("decimal(30,8)")
    return joined.where(far).select(
        "partition", "offset", "symbol", "ts_ms", "price", "vwap",
        (diff.cast("double") / F.col("vwap").cast("double")).alias("deviation"))


def buy_sell_imbalance(trades: DataFrame) -> DataFrame:
    """Per symbol and minute: buyer- against seller-initiated volume (maker flag)."""
    sell = F.col("is_buyer_maker")
    agg = trades.where(_priced()).groupBy("symbol", _minute().alias("minute_ms")).agg(
        F.coalesce(F.sum(F.when(~sell, F.col("quantity"))), F.lit(0)).cast(VOLUME).alias("buy_qty"),
        F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0)).cast(VOLUME).alias("sell_qty"))
    total = F.col("buy_qty") + F.col("sell_qty")
    return agg.withColumn("imbalance", F.when(total != 0, (F.col("buy_qty") - F.col("sell_qty")).cast("double")
                                              / total.cast("double")))


def anchored_vwap(trades: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """Running VWAP per symbol from local midnight up to each second with priced trades."""
    spark = trades.sparkSession
    priced = trades.where(_priced()).withColumn(
        "day", local_date(spark, F.timestamp_millis("ts_ms"), tz))
    secs = priced.groupBy("symbol", "day", epoch_second(F.col("ts_ms")).alias("sec")).agg(
        F.sum("quantity").alias("q"), F.sum(F.col("price") * F.col("quantity")).alias("n"))
    w = Window.partitionBy("symbol", "day").orderBy("sec").rowsBetween(Window.unboundedPreceding, 0)
    cum = secs.select("symbol", "sec", "day", F.sum("q").over(w).cast("decimal(38,8)").alias("cum_qty"),
                      F.sum("n").over(w).cast(NOTIONAL).alias("cum_notional"))
    return cum.withColumn("anchored_vwap", F.try_divide(F.col("cum_notional"), F.col("cum_qty")).cast(
        "decimal(38,8)"))


def vwap_bands(trades: DataFrame, size_s: int = 10, slide_s: int = 1, width: float = 2.0) -> DataFrame:
    """Sliding VWAP with volume-weighted standard-deviation bands.

    The weighted variance is summed without cancellation: each second keeps
    moments of ``price - min price of that second`` (small, exact decimals),
    and in each window they are re-centred on the window's VWAP through the
    exact difference between the two reference prices.
    """
    from tickwise.operators.windows import window_starts
    valid = trades.where(F.col("price").isNotNull() & (F.col("quantity") > 0))
    # Reference price of each second: its lowest price. Trades are first added
    # up per price, so only distinct prices are shuffled.
    prices = valid.groupBy("symbol", epoch_second(F.col("ts_ms")).alias("sec"), "price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("w"),
        F.sum(F.col("price") * F.col("quantity")).alias("sp"))
    refd = prices.withColumn("m", F.min("price").over(Window.partitionBy("symbol", "sec")))
    d = (F.col("price") - F.col("m")).cast("double")
    q = F.col("w").cast("double")
    moments = refd.groupBy("symbol", "sec", "m").agg(
        F.sum("n").alias("n"), F.sum("w").alias("w"),
        F.sum("sp").alias("sp"),
        F.sum(q * d).alias("a"), F.sum(q * d * d).alias("b"))
    exploded = moments.withColumn("start_s", F.explode(window_starts(F.col("sec"), size_s, slide_s)))
    win = Window.partitionBy("symbol", "start_s")
    # Centre r: the window VWAP rounded to 8 places (an exact decimal).
    centred = exploded.withColumn("_r", (F.sum("sp").over(win) / F.sum("w").over(win)).cast("decimal(38,8)"))
    delta = (F.col("m").cast("decimal(30,8)") - F.col("_r").cast("decimal(30,8)")).cast("double")
    wd = F.col("w").cast("double")
    term = F.col("b") + 2 * delta * F.col("a") + delta * delta * wd
    first_moment = F.col("a") + delta * wd
    agg = centred.groupBy("symbol", "start_s").agg(
        F.sum("n").alias("trades"),
        (F.sum("sp").cast("double") / F.sum("w").cast("double")).alias("vwap"),
        F.sum(term).alias("_ss"), F.sum(first_moment).alias("_s1"), F.sum("w").cast("double").alias("_w"))
    # Parallel-axis step from the rounded centre to the exact mean.
    variance = (F.col("_ss") - F.col("_s1") * F.col("_s1") / F.col("_w")) / F.col("_w")
    stdev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    return agg.select(
        "symbol", (F.col("start_s") * 1000).alias("window_start_ms"),
        ((F.col("start_s") + size_s) * 1000).alias("window_end_ms"), "trades", "vwap",
        stdev.alias("stdev"), (F.col("vwap") + width * stdev).alias("upper"),
        (F.col("vwap") - width * stdev).alias("lower"))


def vwap_changes(vwap_rows: DataFrame) -> DataFrame:
    """Change between consecutive VWAP windows of a symbol (a return series).

    Windows are ordered per symbol and UTC day; each day's first window
    takes its predecessor from the symbol's previous day.
    """
    rows = vwap_rows.where(F.col("vwap").isNotNull()).select("symbol", "window_end_ms", "vwap")
    prev = with_previous(rows, ["symbol"], "window_end_ms", ["vwap"], F.floor(F.col("window_end_ms") / DAY_MS))
    # decimal(37,8) operands keep the difference exact at 8 places.
    change = (F.col("vwap").cast("decimal(37,8)") - F.col("prev_vwap").cast("decimal(37,8)")).cast("decimal(38,8)")
    return prev.where(F.col("prev_window_end_ms").isNotNull()).select(
        "symbol", "window_end_ms", F.col("prev_window_end_ms").alias("prev_end_ms"), change.alias("change"),
        F.when(F.col("prev_vwap") != 0, change.cast("double") / F.col("prev_vwap").cast("double")).alias("ret"),
        ((F.col("window_end_ms") - F.col("prev_window_end_ms")) / 1000).cast("bigint").alias("gap_s"))


def _second_vwap(trades: DataFrame) -> DataFrame:
    valid = trades.where((F.col("price") > 0) & (F.col("quantity") > 0))
    return valid.groupBy("symbol", epoch_second(F.col("ts_ms")).alias("sec")).agg(
        (F.sum(F.col("price") * F.col("quantity")).cast("double") / F.sum("quantity").cast("double")).alias("v"))


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Per symbol and minute: realized volatility of log returns between one-second VWAPs."""
    secs = _second_vwap(trades).withColumn("minute_ms", floor_to(F.col("sec") * 1000, MS_PER_MINUTE))
    w = Window.partitionBy("symbol", "minute_ms").orderBy("sec")
    rets = secs.withColumn("r", F.log(F.col("v") / F.lag("v").over(w))).where(F.col("r").isNotNull())
    return rets.groupBy("symbol", "minute_ms").agg(
        F.count(F.lit(1)).alias("n_returns"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("rv"))


def ewma_vwap(trades: DataFrame, tau_s: float = 60.0) -> DataFrame:
    """Exponentially smoothed per-second VWAP per symbol.

    ``e_1 = v_1`` and ``e_i = e_(i-1) + a_i (v_i - e_(i-1))`` with
    ``a_i = 1 - exp(-(t_i - t_(i-1)) / tau)`` unrolls to
    ``e_i = sum_j c_j exp(-(t_i - t_j) / tau)`` with ``c_j = a_j v_j`` (and
    ``a_1 = 1``). Terms older than ``40 tau`` weigh below 1e-17 and vanish in
    double precision, so each row needs only a bounded look-back: seconds are
    cut into blocks, each block also receives the last ``40 tau`` of the
    previous one, and a running sum adds the weighted terms. No sequential
    pass over a whole symbol is needed. Blocks of ``300 tau`` keep the largest
    weight, ``exp(340)``, well inside a double.
    """
    horizon, block_s = int(40 * tau_s), int(300 * tau_s)
    valid = trades.where(F.col("price").isNotNull() & (F.col("quantity") > 0))
    secs = valid.groupBy("symbol", epoch_second(F.col("ts_ms")).alias("second")).agg(
        (F.sum(F.col("price") * F.col("quantity")).cast("double") / F.sum("quantity").cast("double")).alias("v"))
    blk = F.floor(F.col("second") / block_s).cast("bigint")
    in_tail = F.pmod(F.col("second"), F.lit(block_s)) >= block_s - horizon
    copies = F.when(in_tail, F.array(blk, blk + 1)).otherwise(F.array(blk))
    rows = secs.withColumn("_block", F.explode(copies)).withColumn("_own", F.col("_block") == blk)
    order = Window.partitionBy("symbol", "_block").orderBy("second")
    base = F.col("_block") * block_s - horizon
    gap = F.col("second") - F.lag("second").over(order)
    a = F.when(gap.isNull() | (gap > horizon), F.lit(1.0)).otherwise(1 - F.exp(-gap / F.lit(tau_s)))
    weighted = rows.withColumn("_c", a * F.col("v") * F.exp((F.col("second") - base) / F.lit(tau_s)))
    look = order.rowsBetween(Window.unboundedPreceding, 0)
    smoothed = weighted.withColumn("ewma", F.sum("_c").over(look) * F.exp(-(F.col("second") - base) / F.lit(tau_s)))
    return smoothed.where("_own").select("symbol", "second", "v", "ewma")


def ingest_lag_report(trades: DataFrame) -> DataFrame:
    """Per symbol and minute: delay from trade time to arrival in the topic."""
    lag = F.col("ingest_ms") - F.col("ts_ms")
    return trades.groupBy("symbol", _minute().alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("trades"), F.min(lag).alias("min_lag"), F.max(lag).alias("max_lag"),
        F.avg(lag.cast("double")).alias("mean_lag"),
        F.count(F.when(lag > 2000, True)).alias("over_2s"), F.count(F.when(lag > 3000, True)).alias("over_3s"))


def volume_profile(trades: DataFrame, step: float = 1.001) -> DataFrame:
    """Volume at price per symbol and UTC hour in logarithmic buckets; point of control marked."""
    import math
    valid = trades.where((F.col("price") > 0) & F.col("quantity").isNotNull())
    bucket = F.floor(F.log(F.col("price").cast("double")) / F.lit(math.log(step))).cast("bigint")
    agg = valid.groupBy("symbol", utc_hour(F.col("ts_ms")).alias("hour"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").cast(VOLUME).alias("qty"))
    w = Window.partitionBy("symbol", "hour")
    return agg.select("symbol", "hour", "bucket", F.pow(F.lit(step), F.col("bucket")).alias("price_low"),
                      "trades", "qty", (F.col("qty") == F.max("qty").over(w)).alias("poc"))


def approx_lag_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p95 and p99 of ingest lag per symbol and UTC hour."""
    lag = F.col("ingest_ms") - F.col("ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return trades.groupBy("symbol", utc_hour(F.col("ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


def approx_price_quantiles(trades: DataFrame) -> DataFrame:
    """p1, median and p99 of trade price per symbol and minute, each a price of that minute.

    Trades are counted per price first, and the counts are added up in price order.
    """
    counts = trades.where(F.col("price").isNotNull()).groupBy("symbol", _minute().alias("minute_ms"), "price").agg(
        F.count(F.lit(1)).alias("_n"))
    minute = Window.partitionBy("symbol", "minute_ms")
    upto = F.sum("_n").over(minute.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(minute))
    at = lambda q: F.min(F.when(F.col("_upto") >= F.ceil(F.col("_all") * F.lit(q)), F.col("price")))
    return ranked.groupBy("symbol", "minute_ms").agg(
        F.sum("_n").alias("n"), at(0.01).alias("p01"), at(0.5).alias("p50"), at(0.99).alias("p99"))


def approx_distinct_trades(trades: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct trade ids per symbol and UTC hour (HyperLogLog++)."""
    return trades.where(F.col("trade_id") > 0).groupBy("symbol", utc_hour(F.col("ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"), F.approx_count_distinct("trade_id", rsd).alias("_d")).select(
        "symbol", "hour", "trades", F.least("_d", "trades").alias("distinct_ids"))


def heavy_hitter_symbols(trades: DataFrame, share: float = 0.05) -> DataFrame:
    """Symbols with more than ``share`` of a minute's trades, with their counts.

    Counts come from one partially aggregated pass per (minute, symbol);
    the minute totals are a window over those few rows.
    """
    counts = trades.groupBy(_minute().alias("minute_ms"), "symbol").agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy("minute_ms"))
    return (counts.withColumn("_total", total).where(F.col("est_count") > F.lit(share) * F.col("_total"))
            .select("minute_ms", "symbol", "est_count"))


def volume_anomalies(trades: DataFrame, lookback: int = 60, min_history: int = 10,
                     z_limit: float = 4.0) -> DataFrame:
    """Minutes whose volume is far above the symbol's trailing hour (z-score).

    Minutes without trades between a symbol's first and last minute count as
    volume 0. They are never materialised: over the ``lookback`` preceding
    minutes, the traded ones give the sums and the rest only add to the
    count, which is the number of minutes since the symbol's first minute,
    capped at ``lookback``. A quiet minute has volume 0 and cannot be flagged.
    Minutes are ordered per symbol and UTC day; each day also receives the
    previous day's last ``lookback`` minutes, so no task holds a symbol's
    whole history.
    """
    valid = trades.where(F.col("price").isNotNull() & (F.col("quantity") > 0))
    vol = valid.groupBy("symbol", _minute().alias("minute_ms")).agg(F.sum("quantity").cast(VOLUME).alias("vol"))
    vol = materialize(vol, "minute_volumes")
    firsts = vol.groupBy("symbol").agg(F.min("minute_ms").alias("_first"))
    day = F.floor(F.col("minute_ms") / DAY_MS).cast("bigint")
    tail = (F.col("minute_ms") - day * DAY_MS) >= DAY_MS - lookback * MS_PER_MINUTE
    copies = vol.withColumn("_day", F.explode(F.when(tail, F.array(day, day + 1)).otherwise(F.array(day))))
    copies = copies.withColumn("_own", F.col("_day") == day)
    trailing = (Window.partitionBy("symbol", "_day").orderBy("minute_ms")
                .rangeBetween(-lookback * MS_PER_MINUTE, -MS_PER_MINUTE))
    x = F.col("vol").cast("double")
    stats = copies.select(
        "symbol", "minute_ms", "vol", "_own",
        F.coalesce(F.sum(x).over(trailing), F.lit(0.0)).alias("_s"),
        F.coalesce(F.sum(x * x).over(trailing), F.lit(0.0)).alias("_q"),
        F.min("vol").over(trailing).alias("_low"), F.max("vol").over(trailing).alias("_high"),
        F.count("vol").over(trailing).alias("_traded")).where("_own")
    stats = stats.join(firsts, "symbol").withColumn("_n", F.least(
        F.lit(lookback).cast("bigint"), ((F.col("minute_ms") - F.col("_first")) / MS_PER_MINUTE).cast("bigint")))
    # try_divide: the count guard below may be evaluated after these.
    mean = F.try_divide(F.col("_s"), F.col("_n"))
    # equal minutes have no spread, whatever the rounding of the sums below leaves
    even = (F.col("_traded") == 0) | ((F.col("_traded") == F.col("_n")) & (F.col("_low") == F.col("_high")))
    var = F.when(even, 0.0).otherwise(F.greatest(F.try_divide(F.col("_q"), F.col("_n")) - mean * mean, F.lit(0.0)))
    out = stats.where(F.col("_n") >= min_history).select(
        "symbol", "minute_ms", "vol", mean.alias("mean"), F.sqrt(var).alias("stdev"))
    z = F.try_divide(F.col("vol").cast("double") - F.col("mean"), F.col("stdev"))
    return out.where(F.col("stdev") > 0).withColumn("z", z).where(F.col("z") > z_limit)


def daily_vwap(trades: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """Whole-day VWAP and volume per symbol by local calendar day."""
    spark = trades.sparkSession
    day = local_date(spark, F.timestamp_millis("ts_ms"), tz).alias("day")
    agg = trades.groupBy("symbol", day).agg(
        F.count(F.lit(1)).alias("trade_count"), F.count(F.when(_priced(), True)).alias("priced_trades"),
        F.coalesce(F.sum(F.when(_priced(), F.col("quantity"))), F.lit(0)).cast(VOLUME).alias("qty_sum"),
        F.coalesce(F.sum(F.when(_priced(), F.col("price") * F.col("quantity"))), F.lit(0)).cast(NOTIONAL)
        .alias("notional"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    return agg.select("symbol", "day", "trade_count", "priced_trades", "qty_sum", "notional",
                      vwap(F.col("notional"), F.col("qty_sum")).alias("vwap"), "first_ms", "last_ms")
