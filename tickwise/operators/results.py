"""VWAP results on the wire: keyed one-line JSON messages, and their decoding.

Encoding: key ``SYMBOL|ma`` in UTF-8; value a one-line JSON object with
fixed key order, NULL fields omitted and the two decimals as plain unquoted
numbers with 8 places. Decoding follows the history store's rules: unknown
keys are ignored, absent fields take their type's default, and a message is
*broken* when it is not a UTF-8 JSON object or a known key holds a value of
the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.decimals import truncate_to
from tickwise.functions.json_fields import one_json_value
from tickwise.sources.topic import utf8_text

# Result JSON keys in wire order, with the result column each one carries.
WIRE_FIELDS = [
    ("symbol", "symbol"),
    ("ma", "ma"),
    ("windowStart", "window_start_ms"),
    ("windowEnd", "window_end_ms"),
    ("rawDataCount", "trade_count"),
    ("qtySum", "qty_sum"),
    ("vwap", "vwap"),
    ("secFilled", "sec_filled"),
    ("eventTimeMin", "event_min_ms"),
    ("eventTimeMax", "event_max_ms"),
    ("emitTime", "emit_ms"),
    ("eventToEmitLatencyMs", "event_latency_ms"),
    ("firstIngestToEmitLatencyMs", "first_ingest_latency_ms"),
    ("lastIngestToEmitLatencyMs", "last_ingest_latency_ms"),
]
_DECIMAL_KEYS = {"qtySum", "vwap"}

# Types used to decode each known key; decimals are read wide and narrowed
# afterwards so that truncation sees every digit.
_DECODE_SCHEMA = (
    "symbol string, ma double, windowStart bigint, windowEnd bigint, rawDataCount bigint, "
    "qtySum decimal(38,18), vwap decimal(38,18), secFilled bigint, eventTimeMin bigint, "
    "eventTimeMax bigint, emitTime bigint, eventToEmitLatencyMs bigint, "
    "firstIngestToEmitLatencyMs bigint, lastIngestToEmitLatencyMs bigint, _corrupt_record string"
)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false",
                 "mode": "PERMISSIVE"}
# Spark's JSON reader accepts numeric text for decimal fields; reading the two
# decimal keys as doubles once more rejects text there, as the store does. This
# second reading also rejects text after the object.
_TYPE_CHECK = "x array<struct<qtySum: double, vwap: double>>, _corrupt_record string"

PARSED_COLUMNS = [
    "partition", "offset", "key_text", "symbol", "ma", "windowStart", "windowEnd", "rawDataCount",
    "qtySum", "vwap", "secFilled", "eventTimeMin", "eventTimeMax", "emitTime", "eventToEmitLatencyMs",
    "firstIngestToEmitLatencyMs", "lastIngestToEmitLatencyMs",
]


def result_key(symbol: Column, ma: Column) -> Column:
    """UTF-8 message key ``symbol|ma``: one VWAP series per key, so per partition."""
    return F.concat_ws("|", symbol, ma.cast("string")).cast("binary")


def _plain_decimal(c: Column) -> Column:
    # A decimal cast to string is plain (never 1E-8); spliced in unquoted.
    return c.cast("decimal(38,8)").cast("string")


def result_json(results: DataFrame) -> Column:
    """One-line JSON text of a result row, keys in wire order, NULLs omitted."""
    fields = []
    for key, col in WIRE_FIELDS:
        value = _plain_decimal(F.col(col)) if key in _DECIMAL_KEYS else F.col(col)
        fields.append(value.alias(key))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    for key in _DECIMAL_KEYS:
        text = F.regexp_replace(text, f'"{key}":"(-?[0-9.]+)"', f'"{key}":$1')
    return text


def encode_results(results: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages for the result topic: ``symbol, window_start_ms, window_end_ms, key, value``.

    ``keep`` names further columns to carry along (for ordering the sends).
    """
    return results.select(
        "symbol", "window_start_ms", "window_end_ms", *(keep or []),
        result_key(F.col("symbol"), F.col("ma")).alias("key"),
        result_json(results).cast("binary").alias("value"))


def decode_results(records: DataFrame) -> DataFrame:
    """Add ``_r`` (decoded known keys) and ``broken`` to result-topic records."""
    text = F.col("value").cast("string")
    valid = F.is_valid_utf8(text)
    fenced = F.inline(F.array(F.struct(
        F.from_json(text, _DECODE_SCHEMA, _JSON_OPTIONS).alias("_r"),
        F.from_json(one_json_value(text), _TYPE_CHECK, _JSON_OPTIONS).alias("_checked"))))
    decoded = records.select("*", utf8_text(F.col("value")).alias("value_text"), valid.alias("_utf8"),
                             fenced)
    r = F.col("_r")
    overflow = (r["vwap"].isNotNull() & truncate_to(r["vwap"], 6, "decimal(18,6)").isNull()) | (
        r["qtySum"].isNotNull() & truncate_to(r["qtySum"], 8, "decimal(18,8)").isNull())
    checked = F.col("_checked")
    mistyped = (checked["_corrupt_record"].isNotNull() | (F.size(checked["x"]) != 1)
                | (r["symbol"].isNotNull() & ~F.col("value_text").rlike(r'"symbol"\s*:\s*"')))
    broken = (F.col("value").isNull() | ~F.coalesce(F.col("_utf8"), F.lit(False)) | r.isNull()
              | r["_corrupt_record"].isNotNull() | F.coalesce(mistyped, F.lit(True)) | overflow)
    return decoded.withColumn("broken", broken)


def _zero(c: Column, typ: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(typ))


def parsed_result_columns() -> list[Column]:
    r = F.col("_r")
    return [
        F.coalesce(r["symbol"], F.lit("")).alias("symbol"),
        _zero(r["ma"], "double").alias("ma"),
        _zero(r["windowStart"], "bigint").alias("windowStart"),
        _zero(r["windowEnd"], "bigint").alias("windowEnd"),
        _zero(r["rawDataCount"], "bigint").alias("rawDataCount"),
        _zero(truncate_to(r["qtySum"], 8, "decimal(18,8)"), "decimal(18,8)").alias("qtySum"),
        _zero(truncate_to(r["vwap"], 6, "decimal(18,6)"), "decimal(18,6)").alias("vwap"),
        _zero(r["secFilled"], "bigint").alias("secFilled"),
        _zero(r["eventTimeMin"], "bigint").alias("eventTimeMin"),
        _zero(r["eventTimeMax"], "bigint").alias("eventTimeMax"),
        _zero(r["emitTime"], "bigint").alias("emitTime"),
        _zero(r["eventToEmitLatencyMs"], "bigint").alias("eventToEmitLatencyMs"),
        _zero(r["firstIngestToEmitLatencyMs"], "bigint").alias("firstIngestToEmitLatencyMs"),
        _zero(r["lastIngestToEmitLatencyMs"], "bigint").alias("lastIngestToEmitLatencyMs"),
    ]


def parse_results(records: DataFrame) -> DataFrame:
    """Typed result rows from the result topic; broken messages are left out."""
    decoded = decode_results(records.select("key", "value", "partition", "offset", "timestamp"))
    return decoded.where(~F.col("broken")).select(
        "partition", "offset", utf8_text(F.col("key")).alias("key_text"), *parsed_result_columns())


def broken_results(records: DataFrame) -> DataFrame:
    """Messages the history loader must skip."""
    decoded = decode_results(records.select("value", "partition", "offset", "timestamp"))
    return decoded.where(F.col("broken")).select("partition", "offset", "timestamp", "value_text")
