"""Arrival order, the event-time high-water mark and late data.

A streaming job sees trades in arrival order. For each trade, ``M`` is the
largest event time (``ts_ms``) among trades that arrived before it; a
(trade, window) pair is *on time* while ``M < end + delay``, *late* while
``end + delay <= M < end + delay + lateness`` and *dropped* after that.

``M`` is a running maximum over a global order. It is computed without a
single-task window: trades are first reduced to the largest event time per
arrival millisecond, whose running maximum is taken per minute of arrival,
with the maximum of all earlier minutes carried in. Trades themselves are
only ordered within their millisecond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import floor_div
from tickwise.functions.decimals import NOTIONAL, VOLUME
from tickwise.operators.windows import (finalize, gate, second_partials, seconds_in, seconds_mask,
                                        unite_masks, window_partials)
from tickwise.session import materialize

DELAY_MS = 2000      # watermark delay: out-of-orderness tolerated before a window fires
LATENESS_MS = 1000   # allowed lateness after the first firing
SIZE_S = 10
ARRIVAL = ["ingest_ms", "partition", "offset"]


def with_prior_max(trades: DataFrame, order: list[str] | None = None, value: str = "ts_ms",
                   out: str = "prior_max_ms") -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly earlier in ``order``.

    NULL for the first row. ``order[0]`` is the arrival time in milliseconds;
    ties on it are broken by the remaining columns. ``trades`` is read twice,
    so it should be a stored or cached table.
    """
    order = order or ARRIVAL
    lead = order[0]
    so_far = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    tops = trades.groupBy(lead).agg(F.max(value).alias("_top")).withColumn("_minute", floor_div(F.col(lead), 60_000))
    carry = tops.groupBy("_minute").agg(F.max("_top").alias("_top")).select(
        "_minute", F.max("_top").over(so_far(Window.orderBy("_minute"))).alias("_carry"))
    marks = tops.withColumn("_in", F.max("_top").over(so_far(Window.partitionBy("_minute").orderBy(lead)))).join(
        carry, "_minute").select(lead, F.greatest("_in", "_carry").alias("_before"))
    within = so_far(Window.partitionBy(lead).orderBy(*order[1:]))
    return trades.withColumn("_within", F.max(value).over(within)).join(marks, lead, "left").select(
        *trades.columns, F.greatest("_within", "_before").alias(out))


def first_kept_start(prior_max: Column, size_s: int, threshold_ms: int) -> Column:
    """Earliest window start (s) whose pair with this trade is kept.

    A pair is kept while ``M < end + threshold``, i.e. for window starts
    ``s > (M - size - threshold) / 1000``. NULL ``M`` keeps every window.
    """
    return floor_div(prior_max - F.lit(size_s * 1000 + threshold_ms), 1000) + 1


def replay_windows(trades: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                   lateness_ms: int = LATENESS_MS, prior_max: str = "prior_max_ms") -> DataFrame:
    """Per-window partials over kept (trade, window) pairs.

    ``trades`` carries ``prior_max`` (see :func:`with_prior_max`). A pair is
    kept while ``M < end + delay + lateness``.
    """
    keep = first_kept_start(F.col(prior_max), size_s, delay_ms + lateness_ms)
    per_second = second_partials(trades.withColumn("_keep_from", keep), keys=["_keep_from"])
    return window_partials(per_second, size_s, 1, keep_from_col="_keep_from", unique_seconds=False)


def streamed_vwap(trades: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                  lateness_ms: int = LATENESS_MS, clock: Column | None = None,
                  prior_max: str | None = None) -> DataFrame:
    """Final results of the streaming VWAP job, replayed from a finite input.

    Windows are final once ``end + delay + lateness`` is at most the largest
    event time of the input; later windows are still open and absent.
    """
    if prior_max is None:
        trades = materialize(with_prior_max(materialize(trades, "trades")), "marked_trades")
        prior_max = "prior_max_ms"
    windows = replay_windows(trades, size_s, delay_ms, lateness_ms, prior_max)
    horizon = trades.select(F.max("ts_ms")).scalar()
    closed = windows.where(F.col("window_end_ms") + F.lit(delay_ms + lateness_ms) <= horizon)
    return finalize(gate(closed), ma=size_s, clock=clock)


def window_phases(prior_max: Column, ts_ms: Column, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                  lateness_ms: int = LATENESS_MS) -> Column:
    """Struct of (on_time, late, dropped) window counts for one trade."""
    last_start = floor_div(ts_ms, 1000)
    ends = F.transform(F.sequence(F.lit(0), F.lit(size_s - 1)),
                       lambda k: (last_start - k + size_s) * 1000)
    on_time = F.size(F.filter(ends, lambda e: prior_max.isNull() | (prior_max < e + delay_ms)))
    dropped = F.size(F.filter(ends, lambda e: prior_max >= e + delay_ms + lateness_ms))
    return F.struct(on_time.alias("on_time"), (F.lit(size_s) - on_time - dropped).alias("late"),
                    dropped.alias("dropped"))


def arrival_phases(trades: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                   lateness_ms: int = LATENESS_MS) -> DataFrame:
    """For each trade: the lag behind the high-water mark and its windows per phase."""
    marked = with_prior_max(materialize(trades, "trades"))
    phases = window_phases(F.col("prior_max_ms"), F.col("ts_ms"), size_s, delay_ms, lateness_ms)
    return marked.select(
        "partition", "offset", "symbol", "ts_ms",
        (F.col("prior_max_ms") - F.col("ts_ms")).alias("lag_ms"),
        phases["on_time"].cast("int").alias("on_time"), phases["late"].cast("int").alias("late"),
        phases["dropped"].cast("int").alias("dropped"))


def dropped_trades(phases: DataFrame, size_s: int = SIZE_S) -> DataFrame:
    """Per symbol and minute with late or dropped pairs: how much lateness cost."""
    minute = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(60000))).alias("minute_ms")
    return (phases.groupBy("symbol", minute).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("late").cast("bigint").alias("late_pairs"),
        F.sum("dropped").cast("bigint").alias("dropped_pairs"),
        F.count(F.when(F.col("dropped") == size_s, True)).alias("fully_dropped"))
        .where((F.col("late_pairs") > 0) | (F.col("dropped_pairs") > 0)))


WAITS_S = (0, 1, 2, 3, 5, 10, 30, 60, 300, 600)


def lateness_what_if(trades: DataFrame, waits_s: tuple[int, ...] = WAITS_S, size_s: int = SIZE_S) -> DataFrame:
    """What a streaming job would lose if it closed windows ``wait_s`` seconds after their end.

    Per waiting time: all (trade, window) pairs and the dropped ones, trades and
    windows that lose a pair, and those that lose all. A window loses a pair if
    its latest mark has passed its closing time, and all if its earliest one has.
    """
    marked = materialize(with_prior_max(materialize(trades, "trades")), "marked_trades")
    sec, mark = floor_div(F.col("ts_ms"), 1000), F.col("prior_max_ms")
    names = ["pairs", "dropped_pairs", "trades_hit", "trades_lost", "windows_hit", "windows_lost"]

    def totals(df: DataFrame, counts) -> DataFrame:
        """One row per waiting time from a single aggregate; ``counts(wait_s)`` gives the values to add up."""
        sums = df.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(f"{name}_{wait}")
                        for wait in waits_s for name, value in zip(names, counts(wait))])
        return sums.select(F.inline(F.array(*[
            F.struct(F.lit(wait).alias("wait_s"), *[F.col(f"{name}_{wait}").alias(name) for name in names])
            for wait in waits_s])))

    none = F.lit(0)

    def of_trades(wait: int) -> list[Column]:
        late = F.coalesce(floor_div(mark - 1000 * wait, 1000) - sec, none)
        lost = F.least(F.greatest(late, none), F.lit(size_s))
        return [F.lit(size_s), lost, (lost > 0).cast("int"), (lost == size_s).cast("int"), none, none]

    def of_windows(wait: int) -> list[Column]:
        closing = F.col("_end") * 1000 + 1000 * wait
        passed = lambda c: F.coalesce((F.col(c) >= closing).cast("int"), none)
        return [none, none, none, none, passed("_latest"), passed("_earliest")]

    first_arrival = F.lit(-2**62).cast("bigint")  # before every closing time
    seconds = marked.groupBy("symbol", sec.alias("_sec")).agg(
        F.max(mark).alias("_latest"), F.min(F.coalesce(mark, first_arrival)).alias("_earliest"))
    windows = seconds.withColumn("_end", F.explode(F.sequence(F.col("_sec") + 1, F.col("_sec") + size_s))).groupBy(
        "symbol", "_end").agg(F.max("_latest").alias("_latest"), F.min("_earliest").alias("_earliest"))
    return totals(marked, of_trades).unionByName(totals(windows, of_windows)).groupBy("wait_s").agg(
        *[F.sum(name).alias(name) for name in names])


REVISION_COLUMNS = [
    "symbol", "ma", "window_start_ms", "window_end_ms", "revision", "trade_count", "qty_sum", "vwap",
    "sec_filled", "event_min_ms", "event_max_ms", "emit_ms", "event_latency_ms",
    "first_ingest_latency_ms", "last_ingest_latency_ms",
]


PAIR_ORDER = ["late", "ingest_ms", "partition", "offset"]


def revision_pairs(marked: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                   lateness_ms: int = LATENESS_MS) -> DataFrame:
    """What each window gathers: one partial over its on-time pairs, then one row per late pair.

    ``marked`` carries ``prior_max_ms`` (see :func:`with_prior_max`). Ordered by
    :data:`PAIR_ORDER`, a window's rows are in arrival order, because none of its
    pairs is on time after its first late one. With a 1 s slide and a lateness of at
    most 1 s, a trade is late for at most one window, so late pairs never multiply rows.
    """
    if lateness_ms > 1000:
        raise ValueError("late revisions support a lateness of at most one slide (1 s)")
    m = F.col("prior_max_ms")
    keep = first_kept_start(m, size_s, delay_ms)
    per_second = second_partials(marked.withColumn("_keep_from", keep), keys=["_keep_from"])
    on_time = window_partials(per_second, size_s, 1, keep_from_col="_keep_from", unique_seconds=False,
                              with_mask=True)
    # The one window whose late band holds M: end in (M - delay - lateness, M - delay].
    late_end = floor_div(m - F.lit(delay_ms), 1000) * 1000
    late_start = late_end - size_s * 1000
    sec = floor_div(F.col("ts_ms"), 1000)
    late = marked.where(
        m.isNotNull() & (late_end > m - F.lit(delay_ms + lateness_ms))
        & (late_start <= sec * 1000) & (sec * 1000 < late_end))
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    late_rows = late.select(
        "symbol", late_start.alias("window_start_ms"), late_end.alias("window_end_ms"),
        F.lit(1).alias("late"), "ingest_ms", "partition", "offset",
        F.when(priced, F.col("price") * F.col("quantity")).cast(NOTIONAL).alias("notional_sum"),
        F.when(priced, F.col("quantity")).cast(VOLUME).alias("qty_sum"),
        F.lit(1).cast("bigint").alias("trade_count"),
        F.col("ts_ms").alias("event_min_ms"), F.col("ts_ms").alias("event_max_ms"),
        F.col("ingest_ms").alias("ingest_min_ms"), F.col("ingest_ms").alias("ingest_max_ms"),
        seconds_mask(sec - late_start / 1000, size_s).alias("sec_mask"))
    first_rows = on_time.select(
        "symbol", "window_start_ms", "window_end_ms", F.lit(0).alias("late"),
        F.lit(None).cast("bigint").alias("ingest_ms"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), "notional_sum", "qty_sum", "trade_count",
        "event_min_ms", "event_max_ms", "ingest_min_ms", "ingest_max_ms", "sec_mask")
    return first_rows.unionByName(late_rows)


def late_revisions(trades: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                   lateness_ms: int = LATENESS_MS, clock: Column | None = None) -> DataFrame:
    """Each window's on-time firing, then one cumulative revision per late pair.

    A window first fires when the largest event time so far reaches ``end + delay``;
    that firing covers its on-time pairs. Every late pair then emits the
    window again over all on-time and late pairs that arrived up to it, in
    arrival order, without retracting earlier rows. Revisions are numbered
    from 0; a firing with negative cumulative volume emits nothing but keeps
    its number. The running sums are partitioned by window, so a busy symbol is
    spread over its many windows.
    """
    marked = materialize(with_prior_max(materialize(trades, "trades")), "marked_trades")
    fired_until = marked.select(F.max("ts_ms")).scalar()
    rows = revision_pairs(marked, size_s, delay_ms, lateness_ms).where(
        (F.col("late") == 1) | (F.col("window_end_ms") + F.lit(delay_ms) <= fired_until))
    order = Window.partitionBy("symbol", "window_start_ms").orderBy(*PAIR_ORDER)
    w = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = rows.select(
        "symbol", "window_start_ms", "window_end_ms",
        (F.row_number().over(order) - 1).cast("int").alias("revision"),
        F.sum("notional_sum").over(w).cast(NOTIONAL).alias("notional_sum"),
        F.sum("qty_sum").over(w).cast(VOLUME).alias("qty_sum"),
        F.sum("trade_count").over(w).alias("trade_count"),
        F.min("event_min_ms").over(w).alias("event_min_ms"),
        F.max("event_max_ms").over(w).alias("event_max_ms"),
        F.min("ingest_min_ms").over(w).alias("ingest_min_ms"),
        F.max("ingest_max_ms").over(w).alias("ingest_max_ms"),
        seconds_in(unite_masks(F.col("sec_mask"), size_s, over=w)).alias("sec_filled"),
    ).withColumn("notional_sum", F.coalesce("notional_sum", F.lit(0).cast(NOTIONAL))).withColumn(
        "qty_sum", F.coalesce("qty_sum", F.lit(0).cast(VOLUME)))
    return finalize(gate(cumulative), ma=size_s, clock=clock, extra=["revision"]).select(*REVISION_COLUMNS)
