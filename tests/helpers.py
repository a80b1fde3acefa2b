"""Small hand-built inputs for tests."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

B = 1704067200000  # 2024-01-01T00:00:00Z in epoch ms

TRADE_SCHEMA = ("symbol string, ts_ms bigint, price decimal(18,8), quantity decimal(18,8), ingest_ms bigint, "
                "is_buyer_maker boolean, partition int, offset bigint")


def trades_df(spark, rows):
    """rows: (symbol, ts_ms, price, quantity, ingest_ms[, partition, offset])."""
    out = []
    for i, r in enumerate(rows):
        sym, ts, p, q, ing = r[:5]
        part, off = (r[5], r[6]) if len(r) > 5 else (0, i)
        out.append((sym, ts, None if p is None else Decimal(str(p)), None if q is None else Decimal(str(q)),
                    ing, False, part, off))
    return spark.createDataFrame(out, TRADE_SCHEMA)


def frame(**fields) -> str:
    """A trade frame as JSON text."""
    return json.dumps(fields, separators=(",", ":"))


def records_df(spark, values, start_ms=B, step_ms=1):
    """Topic records with the given text values, arriving in list order on partition 0."""
    rows = [(None if v is None else v.encode("utf-8"), "trades.raw", 0, i, start_ms + i * step_ms, 0)
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, ms bigint, "
                                     "timestampType int")
    return df.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                     F.timestamp_millis("ms").alias("timestamp"), "timestampType")
