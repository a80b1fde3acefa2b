"""Physical plans: one decode per frame, no Python evaluation, pruned scans and partitions."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir
from tickwise.operators import history
from tickwise.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_decodes_once_and_stays_in_the_jvm(spark):
    plan = plan_text(jobs.sliding_vwap(spark, data_dir("sf0.001")))
    assert plan.count("from_json") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ObjectHashAggregate" not in plan


def test_each_field_is_converted_once(spark):
    plan = plan_text(jobs.parse_trades(spark, data_dir("sf0.001")))
    assert plan.count("StructsToJson") == 7


def test_offset_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.offset_gaps(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("value" not in line.split("ReadSchema:")[-1] for line in scans)


def test_series_read_prunes_day_partitions(spark, tmp_path):
    path = str(tmp_path / "hist")
    history.write_history(jobs.stored_history(spark, data_dir("sf0.001")), path)
    stored = history.read_history(spark, path)
    days = sorted(r["window_date"] for r in stored.select("window_date").distinct().collect())
    symbol = stored.first()["symbol"]
    start = dt.datetime.combine(days[-1], dt.time(0, 0))
    series = history.vwap_series(stored, symbol=symbol, start=start.isoformat())
    scans = [line for line in plan_text(series).splitlines() if "FileScan parquet" in line]
    assert scans and all("window_date" in line.split("PartitionFilters:")[1].split("]")[0] for line in scans)
    full = stored.where((stored.symbol == symbol) & (stored.window_end >= start))
    assert sorted(series.collect()) == sorted(
        full.select("window_end", "vwap", "qtySum", "rawDataCount", "secFilled", "emitTime").collect())
