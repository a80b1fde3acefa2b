"""Decode raw trade frames into typed trades.

A frame is a UTF-8 JSON object with case-sensitive one-letter keys:
``e`` event type, ``E`` event time, ``s`` symbol, ``t`` trade id, ``p`` price,
``q`` quantity, ``T`` trade time, ``m`` buyer is maker, ``M`` ignore flag.
``e``/``E``, ``t``/``T`` and ``m``/``M`` are different fields, so frames are
decoded once into a struct with exactly those names, and the struct is then
renamed by position before any field is referenced. Fields whose meaning depends
on their JSON type, such as ``5`` and ``"5"``, are decoded as variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json_fields import json_bool, json_decimal, json_long, json_value, one_json_value
from tickwise.sources.topic import utf8_text

# Frame keys in the order of FRAME_FIELDS below (case-sensitive).
FRAME_KEYS = ["e", "E", "s", "t", "p", "q", "T", "m", "M"]
FRAME_FIELDS = ["event_type", "event_time", "symbol", "trade_id", "price", "quantity",
                "trade_time", "buyer_maker", "ignore"]
_CORRUPT = "_corrupt_record"
TEXT_FIELDS = ("event_type", "symbol")  # taken as text, whatever their JSON type
_TYPES = ["string" if f in TEXT_FIELDS else "variant" for f in FRAME_FIELDS]
_FRAME_SCHEMA = "x array<struct<" + ", ".join(f"`{k}`: {t}" for k, t in zip(FRAME_KEYS, _TYPES)) + f">>, {_CORRUPT} string"
_RENAMED = "struct<x: array<struct<" + ", ".join(f"{f}: {t}" for f, t in zip(FRAME_FIELDS, _TYPES)) + ">>, corrupt: string>"
JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "false",
                 "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

TRADE_COLUMNS = ["partition", "offset", "event_type", "event_time_ms", "symbol", "trade_id", "price",
                 "quantity", "trade_time_ms", "is_buyer_maker", "ignore_flag", "ts_ms", "ingest_ms"]

# Reasons a record cannot become a trade, in the order they are tested.
BAD_REASONS = ["null_value", "json", "decimal", "no_symbol"]


def decode_frame(text: Column) -> Column:
    """The frame as a struct: ``x``, an array with its fields, and ``corrupt``, set if it is malformed."""
    return F.from_json(F.when(F.is_valid_utf8(text), one_json_value(text)), _FRAME_SCHEMA, JSON_OPTIONS).cast(_RENAMED)


def sole_frame(decoded: Column) -> Column:
    """The fields of a :func:`decode_frame` result, NULL unless it is one well-formed object."""
    return F.when(decoded["corrupt"].isNull() & (F.size(decoded["x"]) == 1), F.get(decoded["x"], F.lit(0)))


def event_time(trade_time_ms: Column, event_time_ms: Column) -> Column:
    """Event time: the trade time when it is positive, else the event time."""
    return F.when(trade_time_ms > 0, trade_time_ms).otherwise(event_time_ms)


def trade_columns(frame: Column) -> list[Column]:
    """Typed trade columns from a decoded frame, without ``ts_ms``."""
    return [
        frame["event_type"].alias("event_type"),
        json_long(frame["event_time"]).alias("event_time_ms"),
        frame["symbol"].alias("symbol"),
        json_long(frame["trade_id"]).alias("trade_id"),
        json_decimal(frame["price"]).alias("price"),
        json_decimal(frame["quantity"]).alias("quantity"),
        json_long(frame["trade_time"]).alias("trade_time_ms"),
        json_bool(frame["buyer_maker"]).alias("is_buyer_maker"),
        json_bool(frame["ignore"]).alias("ignore_flag"),
    ]


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``_frame`` (decoded fields as text or JSON text), the typed trade columns and ``reason`` (NULL when good).

    Frames are parsed from their raw bytes as UTF-8; invalid UTF-8 makes a
    frame malformed, as a strict JSON reader would. The parse sits behind a
    one-row generator, so filters on its results cannot be pushed below it
    and the frame is parsed once. The typed columns sit behind a second one,
    and the event time and the reason read those typed columns, so each field is converted once.
    """
    derived = set(TRADE_COLUMNS[2:-1]) | {"reason", "_frame"}
    existing = [c for c in records.columns if c not in derived]
    value = F.col("value")
    text = value.cast("string")
    decoded = records.select(*existing, F.inline(F.array(F.struct(decode_frame(text).alias("_decoded")))))
    fields = F.struct(*((F.col(f"_sole.{f}") if f in TEXT_FIELDS else json_value(F.col(f"_sole.{f}"))).alias(f)
                        for f in FRAME_FIELDS))
    fenced = decoded.withColumn("_sole", sole_frame(F.col("_decoded"))).select(*existing, F.inline(F.array(F.struct(
        F.when(F.col("_sole").isNotNull(), fields).alias("_frame")))))
    typed = fenced.select("*", F.inline(F.array(F.struct(*trade_columns(F.col("_frame"))))))
    frame = F.col("_frame")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(frame.isNull(), F.lit("json"))
        .when((frame["price"].isNotNull() & F.col("price").isNull())
              | (frame["quantity"].isNotNull() & F.col("quantity").isNull()), F.lit("decimal"))
        .when(frame["symbol"].isNull(), F.lit("no_symbol"))
    )
    return typed.withColumns({"ts_ms": event_time(F.col("trade_time_ms"), F.col("event_time_ms")), "reason": reason})


def bad_record_metrics() -> list[Column]:
    """Counts of all records and of bad ones (reasons per record: :func:`bad_trade_frames`)."""
    return [F.count(F.lit(1)).alias("records"), F.count(F.col("reason")).alias("bad")]


def parse_trades(records: DataFrame, keep: list[str] | None = None, observe=None) -> DataFrame:
    """Typed trades from raw topic records; bad records are left out.

    ``records`` has the message schema. The result has :data:`TRADE_COLUMNS`
    (plus any ``keep`` columns); ``ingest_ms`` is the record timestamp.
    ``observe`` (a name or a ``pyspark.sql.Observation``) counts the records
    read and left out while the query runs, without an extra pass; the
    counts reach the observation, query listeners and streaming progress.
    """
    keep = keep or []
    decoded = decode_records(records.select("partition", "offset", "timestamp", "value", *keep))
    if observe is not None:
        decoded = decoded.observe(observe, *bad_record_metrics())
    return decoded.where(F.col("reason").isNull()).withColumn(
        "ingest_ms", F.unix_millis("timestamp")).select(*TRADE_COLUMNS, *keep)


def bad_trade_frames(records: DataFrame) -> DataFrame:
    """Records that cannot become trades, with the first reason that applies."""
    decoded = decode_records(records.select("partition", "offset", "timestamp", "value"))
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "reason", utf8_text(F.col("value")).alias("value_text"))


def trade_dedup(trades: DataFrame) -> DataFrame:
    """Keep each exchange trade once.

    Two rows are the same trade when symbol, event type (NULLs equal) and a
    positive trade id agree; the copy that arrived first by
    ``(ingest_ms, partition, offset)`` is kept. Rows with ``trade_id <= 0``
    all stay, told apart by their place in the topic. One min-struct aggregate
    picks the first copies with map-side combining, so a trade replayed many
    times never piles up in one task.
    """
    same = ["trade_id", "symbol", "event_type"]  # sorting is fastest by the key that tells most trades apart
    order = ["ingest_ms", "partition", "offset"]
    own_place = F.when(~(F.col("trade_id") > 0), F.struct("partition", "offset")).alias("_place")
    rest = [c for c in trades.columns if c not in (*order, *same)]
    first = trades.groupBy(*same, own_place).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(*same, "_first.*").select(*trades.columns)


def canonical_symbol(symbol: Column) -> Column:
    """Symbol spelling unified: surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", ""))


def normalize_symbols(trades: DataFrame) -> DataFrame:
    """Replace each symbol by its canonical form; empty results are dropped as bad."""
    return (trades.withColumn("symbol", canonical_symbol(F.col("symbol")))
            .where(F.length("symbol") > 0))
