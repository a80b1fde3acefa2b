"""Spark's own watermark mode of the streaming VWAP job."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import B, trades_df
from tickwise.operators import windows
from tickwise.streaming import vwap_stream


def test_single_batch_equals_batch_vwap_of_closed_windows(spark, tmp_path):
    # Made-up trades, partly out of order; in one micro-batch none can be late.
    rows = [("AAA", B + i * 700 + (900 if i % 7 == 0 else 0), 100 + i % 5, 1 + i % 3, B + i * 700 + 50)
            for i in range(60)]
    src = str(tmp_path / "trades")
    trades_df(spark, rows).write.parquet(src)
    stream = spark.readStream.schema(trades_df(spark, rows).schema).parquet(src)
    out = vwap_stream.watermarked_vwap(stream)
    query = (out.writeStream.format("memory").queryName("wm_vwap").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.table("wm_vwap")
    horizon = max(r[1] for r in rows)
    want = windows.sliding_vwap(trades_df(spark, rows)).where(F.col("window_end_ms") + 3000 <= horizon)
    cols = ["symbol", "window_start_ms", "trade_count", "qty_sum", "vwap", "sec_filled", "event_min_ms",
            "event_max_ms"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
