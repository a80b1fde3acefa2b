"""Which JSON keys the exchange's frames hold, per event type, so that a changed feed is noticed early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.json_fields import one_json_value
from tickwise.operators.trades import JSON_OPTIONS
from tickwise.session import materialize, setting

# Starts of the type names that Spark gives to JSON values; every other one is a kind of number.
VALUE_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def frame_format_report(records: DataFrame) -> DataFrame:
    """Per event type, JSON key and value type: how many frames have it, their share, and since when and until when.

    All records whose value is a well-formed JSON object count, replays and frames
    that are no trades included. ``event_type`` is NULL where ``e`` is missing or no
    text. A key that a frame repeats counts once, with the type of one occurrence.
    Frames are reduced to counts before anything is shuffled.
    """
    text = F.col("value").cast("string")
    schema = f"x array<map<string, variant>>, {JSON_OPTIONS['columnNameOfCorruptRecord']} string"
    decoded = F.from_json(F.when(F.is_valid_utf8(text), one_json_value(text)), schema, JSON_OPTIONS)
    objects = records.select("timestamp", F.inline(F.array(decoded))).where(
        F.col(JSON_OPTIONS["columnNameOfCorruptRecord"]).isNull() & (F.size("x") == 1) & F.get("x", F.lit(0)).isNotNull())

    def value_type(value):
        name, found = F.schema_of_variant(value), F.when(value.isNull(), "null")
        for start, kind in VALUE_TYPES.items():
            found = found.when(name.startswith(start), kind)
        return found.otherwise("number")

    entries = F.map_entries(F.get("x", F.lit(0)))
    typed = objects.select("timestamp", F.inline(F.array(F.struct(F.transform(entries, lambda e: F.struct(
        e["key"].alias("json_key"), value_type(e["value"]).alias("value_type"),
        F.when(e["key"] == "e", F.try_variant_get(e["value"], "$", "string")).alias("text"))).alias("found")))))
    event_type = F.get(F.filter("found", lambda e: (e["json_key"] == "e") & (e["value_type"] == "string")), F.lit(0))["text"]
    keys = F.transform(F.array_distinct(F.col("found.json_key")), lambda k: F.struct(
        k.alias("json_key"), F.get(F.filter("found", lambda e: e["json_key"] == k), F.lit(0))["value_type"].alias("value_type")))
    frame = F.array(F.struct(F.lit(None).cast("string").alias("json_key"), F.lit(None).cast("string").alias("value_type")))
    counts = typed.select("timestamp", event_type.alias("event_type"), F.inline(F.concat(frame, keys))).groupBy(
        "event_type", "json_key", "value_type").agg(
        F.count("*").alias("frames"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    # the row without a key counts the event type's frames
    of_type = F.max(F.when(F.col("json_key").isNull(), F.col("frames"))).over(Window.partitionBy("event_type"))
    report = counts.withColumn("share", F.col("frames") / of_type).where("json_key is not null").select(
        "event_type", "json_key", "value_type", "frames", "share", "first_seen", "last_seen")
    # otherwise a frame that repeats a key inside a nested object would not be read
    with setting(records.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return materialize(report, "frame_formats")
