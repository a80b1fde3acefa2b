"""The VWAP history table and the reports read from it.

History rows are result messages as the store keeps them: window bounds and
event times as exact timestamps, VWAP truncated to 6 places (0 where the
volume was 0), volume at 8 places, ``ma`` dropped, and ``window_date``, the
local date of the window end, as the partition column. Within a partition
rows are sorted by symbol and window end, so a one-symbol range read touches
few row groups. Revisions and replays are appended; readers pick a window's
latest revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.decimals import truncate_to
from tickwise.functions.timecols import local_date, ms_to_ts, utc_trunc_ts, MS_PER_HOUR, MS_PER_MINUTE
from tickwise.session import materialize, path_exists

STORE_TZ = "Europe/Copenhagen"  # the store's server zone decides the partition day

HISTORY_COLUMNS = [
    "symbol", "window_start", "window_end", "vwap", "qtySum", "rawDataCount", "secFilled",
    "eventTimeMin", "eventTimeMax", "emitTime", "eventToEmitLatencyMs", "firstIngestToEmitLatencyMs",
    "lastIngestToEmitLatencyMs", "window_date",
]
HISTORY_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, vwap decimal(18,6), "
    "qtySum decimal(18,8), rawDataCount bigint, secFilled bigint, eventTimeMin timestamp, "
    "eventTimeMax timestamp, emitTime timestamp, eventToEmitLatencyMs bigint, "
    "firstIngestToEmitLatencyMs bigint, lastIngestToEmitLatencyMs bigint, window_date date"
)


def history_rows(parsed: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """History rows from decoded result messages (see ``parse_results``)."""
    spark = parsed.sparkSession
    return parsed.select(
        "symbol",
        ms_to_ts(F.col("windowStart")).alias("window_start"),
        ms_to_ts(F.col("windowEnd")).alias("window_end"),
        "vwap", "qtySum", "rawDataCount", "secFilled",
        ms_to_ts(F.col("eventTimeMin")).alias("eventTimeMin"),
        ms_to_ts(F.col("eventTimeMax")).alias("eventTimeMax"),
        ms_to_ts(F.col("emitTime")).alias("emitTime"),
        "eventToEmitLatencyMs", "firstIngestToEmitLatencyMs", "lastIngestToEmitLatencyMs",
        local_date(spark, ms_to_ts(F.col("windowEnd")), tz).alias("window_date"),
    )


def results_to_history(results: DataFrame, tz: str = STORE_TZ) -> DataFrame:
    """History rows straight from result rows, converted as the loader converts messages."""
    parsed = results.select(
        "symbol", F.col("window_start_ms").alias("windowStart"), F.col("window_end_ms").alias("windowEnd"),
        F.coalesce(truncate_to(F.col("vwap"), 6, "decimal(18,6)"), F.lit(0).cast("decimal(18,6)")).alias("vwap"),
        truncate_to(F.col("qty_sum"), 8, "decimal(18,8)").alias("qtySum"),
        F.col("trade_count").alias("rawDataCount"), F.col("sec_filled").cast("bigint").alias("secFilled"),
        F.col("event_min_ms").alias("eventTimeMin"), F.col("event_max_ms").alias("eventTimeMax"),
        F.col("emit_ms").alias("emitTime"), F.col("event_latency_ms").alias("eventToEmitLatencyMs"),
        F.col("first_ingest_latency_ms").alias("firstIngestToEmitLatencyMs"),
        F.col("last_ingest_latency_ms").alias("lastIngestToEmitLatencyMs"))
    return history_rows(parsed, tz)


def store_order(rows: DataFrame) -> DataFrame:
    """Range-partition rows by day, symbol and window end, and sort them so; a busy day spans several tasks."""
    return rows.repartitionByRange("window_date", "symbol", "window_end").sortWithinPartitions("window_date", "symbol", "window_end")


def init_history(spark: SparkSession, path: str) -> None:
    """Create an empty history table at ``path`` unless one exists (never erases)."""
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").partitionBy("window_date").parquet(path)


def open_history(spark: SparkSession, folder: str, reset: bool = False) -> str:
    """The path of the history table kept in ``folder``, created if there is none.

    ``reset`` starts again with an empty table. It gets a path of its own, so
    running queries can finish on the old one, whose files stay until their
    owner removes them.
    """
    log = f"{folder.rstrip('/')}/versions"
    versions = spark.read.schema("version int").parquet(log) if path_exists(spark, log) else None
    version = (versions.agg(F.max("version")).first()[0] or 0) if versions else 0
    if reset or not version:
        version += 1
        init_history(spark, f"{folder.rstrip('/')}/table-{version}")
        spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(log)
    return f"{folder.rstrip('/')}/table-{version}"


def write_history(rows: DataFrame, path: str, replace_partitions: bool = False) -> None:
    """Append rows to the history table, or replace the day partitions they cover."""
    writer = store_order(rows.select(*HISTORY_COLUMNS)).write.partitionBy("window_date")
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the table's ``days`` (column ``window_date``); days without rows become empty."""
    rows = materialize(rows.select(*HISTORY_COLUMNS), "replaced_days")
    write_history(rows, path, replace_partitions=True)
    emptied = days.distinct().join(rows.select("window_date").distinct(), "window_date", "left_anti")
    for day in emptied.collect():
        rows.limit(0).drop("window_date").write.mode("overwrite").parquet(f"{path}/window_date={day.window_date}")


def merge_history(incoming: DataFrame, path: str) -> None:
    """Keep only the latest revision of each window that ``incoming`` holds, old or new.

    Only days that lose or gain a row are rewritten, also where a window's day changes.
    """
    stored = read_history(incoming.sparkSession, path)
    rivals = stored.join(incoming.select("symbol", "window_start").distinct(), ["symbol", "window_start"], "left_semi")
    rivals = materialize(rivals.select(*HISTORY_COLUMNS), "rivals")
    latest = materialize(upsert(rivals, incoming), "latest")
    changed = materialize(latest.exceptAll(rivals).select("symbol", "window_start", "window_date").unionByName(
        rivals.exceptAll(latest).select("symbol", "window_start", "window_date")), "changed_windows")
    days, windows = changed.select("window_date").distinct(), changed.select("symbol", "window_start").distinct()
    kept = stored.join(days, "window_date", "left_semi").join(windows, ["symbol", "window_start"], "left_anti")
    new = latest.join(windows, ["symbol", "window_start"], "left_semi")
    replace_days(kept.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS)), days, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


# Latest-revision rule: most trades, then latest emit, then most seconds,
# volume and VWAP; the first struct fields decide the maximum.
_LATEST_ORDER = ["rawDataCount", "emitTime", "secFilled", "qtySum", "vwap"]


def latest_per_window(history: DataFrame) -> DataFrame:
    """One row per (symbol, window_start): its latest revision, replays ignored.

    A max-struct aggregate keeps the whole winning row and combines map-side,
    so a window with many replays never gathers them in one place.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in _LATEST_ORDER and c not in ("symbol", "window_start")]
    best = history.groupBy("symbol", "window_start").agg(
        F.max(F.struct(*_LATEST_ORDER, *rest)).alias("_best"))
    return best.select("symbol", "window_start", "_best.*").select(*HISTORY_COLUMNS)


def compact(history: DataFrame) -> DataFrame:
    """Distinct rows, revisions kept, in store order."""
    return store_order(history.distinct())


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows after merging ``incoming`` into ``existing``: latest revision per window."""
    return latest_per_window(existing.select(*HISTORY_COLUMNS).unionByName(incoming.select(*HISTORY_COLUMNS)))


def corrections(streamed: DataFrame, complete: DataFrame) -> DataFrame:
    """What to change in streamed VWAP results so that they equal those over all trades.

    One row per window whose trade count differs, with the ``action`` (``add``,
    ``remove`` or ``replace``), the streamed figures and the complete ones.
    """
    key = ["symbol", "window_start_ms", "window_end_ms"]
    old = streamed.select(*key, F.col("trade_count").alias("stream_count"), F.col("vwap").alias("stream_vwap"))
    new = complete.select(*key, "trade_count", "qty_sum", "vwap", "sec_filled")
    action = (F.when(F.col("stream_count").isNull(), "add").when(F.col("trade_count").isNull(), "remove")
              .otherwise("replace"))
    return old.join(new, key, "full_outer").where(~F.col("stream_count").eqNullSafe(F.col("trade_count"))).select(
        *key, action.alias("action"), "stream_count", "stream_vwap", "trade_count", "qty_sum", "vwap", "sec_filled")


def correct_history(changes: DataFrame, complete: DataFrame, path: str, tz: str = STORE_TZ) -> None:
    """Apply :func:`corrections` to the history table at ``path``; only days with corrections are rewritten.

    ``complete`` holds the full result rows.
    """
    spark = changes.sparkSession
    new = results_to_history(complete.join(changes.where("action <> 'remove'"), ["symbol", "window_start_ms"],
                                           "left_semi"), tz)
    windows = changes.select("symbol", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
                             local_date(spark, ms_to_ts(F.col("window_end_ms")), tz).alias("window_date"))
    kept = (read_history(spark, path).join(windows.select("window_date").distinct(), "window_date", "left_semi")
            .join(windows, ["symbol", "window_start"], "left_anti"))
    replace_days(kept.select(*HISTORY_COLUMNS).unionByName(new), windows.select("window_date"), path)


def vwap_series(history: DataFrame, symbol: str | None = None, start=None, end=None,
                tz: str = STORE_TZ) -> DataFrame:
    """One symbol's stored series with ``window_end`` in ``[start, end)``, in time order.

    ``symbol`` defaults to the symbol with most stored rows (ties: smallest).
    A ``window_date`` range derived from the bounds lets a partitioned table
    read only the days that can hold the range.
    """
    spark = history.sparkSession
    if symbol is None:
        top = (history.groupBy("symbol").count()
               .orderBy(F.desc("count"), F.asc("symbol")).limit(1).select("symbol"))
        sym = top.scalar()
    else:
        sym = F.lit(symbol)
    cond = F.col("symbol") == sym
    if start is not None:
        lo = F.lit(start).cast("timestamp")
        cond = cond & (F.col("window_end") >= lo) & (F.col("window_date") >= local_date(spark, lo, tz))
    if end is not None:
        hi = F.lit(end).cast("timestamp")
        cond = cond & (F.col("window_end") < hi) & (F.col("window_date") <= local_date(spark, hi, tz))
    return (history.where(cond)
            .select("window_end", "vwap", "qtySum", "rawDataCount", "secFilled", "emitTime")
            .orderBy("window_end", "emitTime"))


def series_by_minute(latest: DataFrame) -> DataFrame:
    """Per symbol and minute: window count, last VWAP and the VWAP range."""
    minute = utc_trunc_ts(F.col("window_end"), MS_PER_MINUTE).alias("minute")
    traded = F.col("qtySum") > 0
    return latest.groupBy("symbol", minute).agg(
        F.count(F.lit(1)).alias("windows"),
        F.max_by("vwap", "window_end").alias("last_vwap"),
        F.min(F.when(traded, F.col("vwap"))).alias("min_vwap"),
        F.max(F.when(traded, F.col("vwap"))).alias("max_vwap"),
        F.max("rawDataCount").alias("max_count"))


def series_gaps(history: DataFrame) -> DataFrame:
    """Runs of missing one-second window ends between stored ones, per symbol.

    Window ends are ordered per symbol and UTC day; each day's first end
    takes its predecessor from the symbol's previous stored day.
    """
    from tickwise.operators.analytics import with_previous
    ends = history.select("symbol", F.unix_micros("window_end").alias("_e")).distinct()
    prev = with_previous(ends, ["symbol"], "_e", [], F.floor(F.col("_e") / 86_400_000_000))
    gaps = prev.where(F.col("_e") - F.col("prev__e") > 1_000_000)
    return gaps.select(
        "symbol", F.timestamp_micros(F.col("prev__e") + 1_000_000).alias("gap_start"),
        F.timestamp_micros(F.col("_e") - 1_000_000).alias("gap_end"),
        (F.floor((F.col("_e") - F.col("prev__e")) / 1_000_000) - 1).cast("bigint").alias("missing"))


def coverage_report(latest: DataFrame) -> DataFrame:
    """Per symbol and UTC hour: how full and how thin the stored windows are."""
    hour = utc_trunc_ts(F.col("window_end"), MS_PER_HOUR).alias("hour")
    return latest.groupBy("symbol", hour).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("secFilled") == 10, True)).alias("full_windows"),
        F.avg(F.col("secFilled").cast("double")).alias("mean_sec_filled"),
        F.count(F.when(F.col("qtySum") == 0, True)).alias("zero_volume"),
        F.count(F.when(F.col("rawDataCount") < 3, True)).alias("thin"))


def signed_u32(c: Column) -> Column:
    """A latency stored as unsigned 32-bit, read back as signed."""
    return F.when(c >= F.lit(2 ** 31), c - F.lit(2 ** 32)).otherwise(c)


def latency_report(history: DataFrame) -> DataFrame:
    """Per symbol and UTC emit hour: event and ingest latency statistics."""
    hour = utc_trunc_ts(F.col("emitTime"), MS_PER_HOUR).alias("hour")
    ev = signed_u32(F.col("eventToEmitLatencyMs"))
    first = signed_u32(F.col("firstIngestToEmitLatencyMs"))
    last = signed_u32(F.col("lastIngestToEmitLatencyMs"))
    return history.groupBy("symbol", hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ev).alias("min_event"), F.max(ev).alias("max_event"),
        F.avg(ev.cast("double")).alias("mean_event"),
        F.avg(F.when(first != -1, first.cast("double"))).alias("mean_first_ingest"),
        F.avg(F.when(last != -1, last.cast("double"))).alias("mean_last_ingest"),
        F.count(F.when(ev < 0, True)).alias("negative"))


def revision_report(history: DataFrame) -> DataFrame:
    """Per window stored more than once: rows, distinct rows, count range and VWAP change.

    Identical rows are first counted per distinct row; a second aggregate
    per window then sums them and picks the first and the latest revision,
    so no step ever holds a window's rows together.
    """
    distinct = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_window = distinct.groupBy("symbol", "window_start").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("rawDataCount").alias("first_count"),
        F.max("rawDataCount").alias("last_count"),
        F.min(F.struct("rawDataCount", "emitTime", "vwap"))["vwap"].alias("_first_vwap"),
        F.max(F.struct(*_LATEST_ORDER))["vwap"].alias("_last_vwap"),
    ).where(F.col("rows") > 1)
    return per_window.select(
        "symbol", "window_start", "rows", "distinct_rows", "first_count", "last_count",
        (F.col("_last_vwap") - F.col("_first_vwap")).cast("decimal(19,6)").alias("vwap_change"))


def daily_summary(latest: DataFrame) -> DataFrame:
    """Per symbol and stored day: windows, VWAP range, weighted VWAP and coverage."""
    traded = F.col("qtySum") > 0
    return latest.groupBy("symbol", "window_date").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"),
        F.min(F.when(traded, F.col("vwap"))).alias("min_vwap"),
        F.max(F.when(traded, F.col("vwap"))).alias("max_vwap"),
        (F.sum(F.when(traded, F.col("vwap") * F.col("qtySum"))).cast("double")
         / F.sum(F.when(traded, F.col("qtySum"))).cast("double")).alias("weighted_vwap"),
        F.avg(F.when(F.col("secFilled") == 10, 1.0).otherwise(0.0)).alias("full_share"))


def topic_diff(history_latest: DataFrame, topic_latest: DataFrame) -> DataFrame:
    """Windows in the overlap of both time ranges that are on one side only or differ."""
    def bounds(df: DataFrame):
        return df.select(F.min("window_end").alias("lo"), F.max("window_end").alias("hi"))
    h = history_latest.select("symbol", "window_end", *[F.col(c).alias("h_" + c) for c in
                                                         ("vwap", "qtySum", "rawDataCount", "secFilled")])
    t = topic_latest.select("symbol", "window_end", *[F.col(c).alias("t_" + c) for c in
                                                       ("vwap", "qtySum", "rawDataCount", "secFilled")])
    hb, tb = bounds(history_latest), bounds(topic_latest)
    lo = F.greatest(hb.select("lo").scalar(), tb.select("lo").scalar())
    hi = F.least(hb.select("hi").scalar(), tb.select("hi").scalar())
    shared = F.col("window_end").between(lo, hi)
    both = h.where(shared).join(t.where(shared), ["symbol", "window_end"], "full_outer")
    side = (F.when(F.col("t_vwap").isNull() & F.col("t_rawDataCount").isNull(), F.lit("history_only"))
            .when(F.col("h_vwap").isNull() & F.col("h_rawDataCount").isNull(), F.lit("topic_only"))
            .when(~F.col("h_vwap").eqNullSafe(F.col("t_vwap")) | ~F.col("h_qtySum").eqNullSafe(F.col("t_qtySum"))
                  | ~F.col("h_rawDataCount").eqNullSafe(F.col("t_rawDataCount"))
                  | ~F.col("h_secFilled").eqNullSafe(F.col("t_secFilled")), F.lit("different")))
    return both.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "symbol", "window_end", "side", F.col("h_vwap").alias("history_vwap"), F.col("t_vwap").alias("topic_vwap"),
        F.col("h_rawDataCount").alias("history_count"), F.col("t_rawDataCount").alias("topic_count"))
