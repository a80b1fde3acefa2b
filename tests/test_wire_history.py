"""Result messages on the wire and the history loader."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import B, records_df, trades_df
from tickwise.operators import history, results, windows
from tickwise.plans import jobs
from tickwise.streaming.history_loader import HistoryLoadBatch, TooManyBrokenMessages, loaded_history

ROWS = [("AAA", B + 100, 100, 1, B + 150), ("AAA", B + 900, 102, 3, B + 950),
        ("BBB", B + 500, 50, 0, 0), ("CCC", B + 700, "0.00000001", "0.00000001", B + 800)]


def result_rows(spark):
    return windows.sliding_vwap(trades_df(spark, ROWS), clock=F.lit(B + 13000))


def test_json_is_plain_and_round_trips(spark):
    res = result_rows(spark)
    msgs = results.encode_results(res)
    one = msgs.where("symbol = 'AAA'").orderBy("window_start_ms").first()
    assert one["key"] == b"AAA|10"
    text = one["value"].decode()
    assert text.startswith('{"symbol":"AAA","ma":10,"windowStart":')
    assert '"qtySum":4.00000000,"vwap":101.50000000' in text and "E-" not in text
    assert list(json.loads(text)) == [k for k, _ in results.WIRE_FIELDS]
    bbb = msgs.where("symbol = 'BBB'").first()["value"].decode()
    assert '"vwap"' not in bbb
    ccc = msgs.where("symbol = 'CCC'").first()["value"].decode()
    assert '"qtySum":0.00000001' in ccc
    recs = records_df(spark, [m["value"].decode() for m in msgs.collect()])
    parsed = results.parse_results(recs)
    assert parsed.count() == res.count()
    back = {(r["symbol"], r["windowStart"]): (r["rawDataCount"], r["qtySum"], r["secFilled"]) for r in parsed.collect()}
    want = {(r["symbol"], r["window_start_ms"]): (r["trade_count"], r["qty_sum"], r["sec_filled"]) for r in res.collect()}
    assert back == want


def test_broken_results(spark):
    # Made-up broken messages next to valid ones.
    vals = ['{"symbol":"A","windowEnd":1704150000000,"vwap":1.23456789}', '{}', '{"other":"x"}', None, '[]',
            'null', 'free text', '{"symbol":"A","rawDataCount":"three"}', '{"symbol":"A","windowStart":{"a":1}}',
            '{"symbol":"A","qtySum":"3.5"}', '{"symbol":"A","vwap":"1.2"}', '{"symbol":"A","ma":"10"}']
    recs = records_df(spark, vals)
    broken = sorted(r["offset"] for r in results.broken_results(recs).collect())
    assert broken == [3, 4, 5, 6, 7, 8, 9, 10, 11]
    good = {r["offset"]: r for r in results.parse_results(recs).collect()}
    assert sorted(good) == [0, 1, 2]
    assert str(good[0]["vwap"]) == "1.234567" and good[1]["symbol"] == ""
    rows = {r["window_date"] for r in history.history_rows(results.parse_results(recs.where("offset = 0"))).collect()}
    assert str(rows.pop()) == "2024-01-02"


def test_loader_replays_batch_without_duplicates(spark, tmp_path):
    msgs = results.encode_results(result_rows(spark))
    recs = records_df(spark, [m["value"].decode() for m in msgs.collect()] + ["broken"] * 3)
    table = str(tmp_path / "hist")
    load = HistoryLoadBatch(table, "t", max_broken=3)
    load(recs, 0)
    load(recs, 0)
    assert loaded_history(spark, table).count() == msgs.count()
    load(recs, 1)
    assert loaded_history(spark, table).count() == 2 * msgs.count()


def test_loader_fails_batch_over_limit(spark, tmp_path):
    recs = records_df(spark, ["broken"] * 4)
    with pytest.raises(TooManyBrokenMessages):
        HistoryLoadBatch(str(tmp_path / "h"), "t", max_broken=3)(recs, 0)


def test_loader_judges_blocks_of_consecutive_messages(spark, tmp_path):
    """Made-up broken messages: few in each block load in one batch, however many there are; a flood across two tasks fails."""
    load = HistoryLoadBatch(str(tmp_path / "h"), "t", max_broken=3, block_messages=10)
    few = records_df(spark, ["broken" if i % 10 < 3 else "{}" for i in range(100)])
    load(few.coalesce(1), 0)
    assert loaded_history(spark, str(tmp_path / "h")).count() == 70
    flood = records_df(spark, ["{}"] * 4 + ["broken"] * 2).coalesce(1).union(records_df(spark, ["broken"] * 2).coalesce(1))
    with pytest.raises(TooManyBrokenMessages):
        load(flood, 1)


def test_history_loads_take_many_blocks_in_a_batch(spark, tmp_path):
    """Invented messages: a longer topic takes no more micro-batches."""
    records_df(spark, ["{}"] * 20_000).coalesce(1).write.parquet(str(tmp_path / "result_records.parquet"))
    loaded = jobs.history_load(spark, str(tmp_path))
    assert loaded.count() == 20_000
    assert len({path.split("batch=")[1].split("/")[0] for path in loaded.inputFiles() if "batch=" in path}) == 1
