"""Summaries, thinned charts, the catalog table and the drop log against direct computations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_lateness import made_up_stream, timed_records
from tickwise.operators import catalog, downsampling, history, summaries, trades
from tickwise.plans import jobs
from tickwise.streaming import vwap_stream


def test_rollup_counts(spark):
    parsed = trades.parse_trades(jobs.trade_topic(spark, data_dir("sf0.001")))
    exact = defaultdict(lambda: (set(), set(), []))
    for symbol, ts, trade in parsed.where("trade_id > 0").select("symbol", "ts_ms", "trade_id").collect():
        for span in summaries.SPANS_S:
            for group in (symbol, None):
                ids, seconds, rows = exact[span, ts // (1000 * span) * 1000 * span, group]
                ids.add((symbol, trade)), seconds.add(ts // 1000), rows.append(1)
    got = summaries.activity_rollup(summaries.minute_summaries(parsed)).collect()
    assert len(got) == len(exact)
    for r in got:
        ids, seconds, rows = exact[r.span_s, r.start_ms, r.symbol]
        assert (r.trades, r.active_seconds) == (len(rows), len(seconds))
        assert abs(r.distinct_trades - len(ids)) <= max(1, 0.05 * len(ids))


def thinned_by_hand(points, keep):
    """points: (x, y) in order; the same two steps, one point at a time."""
    if len(points) <= keep:
        return points
    first, *inner, last = points

    def split(items, groups):
        parts = defaultdict(list)
        for i, p in enumerate(items):
            parts[groups * i // len(items)].append(p)
        return [parts[g] for g in range(groups)]

    extremes = [{min(g, key=lambda p: (p[1], p[0])), max(g, key=lambda p: (p[1], -p[0]))} for g in split(inner, 4 * (keep - 2)) if g]
    groups, kept = split(sorted(set().union(*extremes)), keep - 2), [first]
    for g, following in zip(groups, [*groups[1:], [last]]):
        n, sx, sy = len(following), sum(p[0] for p in following), sum(p[1] for p in following)
        (a, b) = kept[-1]
        kept.append(max(g, key=lambda p: abs(a * (n * p[1] - sy) + p[0] * (sy - n * b) + sx * (b - p[1]))))
    return [*kept, last]


def test_charts_keep_the_shape(spark):
    stored = spark.range(1).select(*[F.lit(0).cast(t).alias(n) for n, t in
                                     (f.split(" ", 1) for f in history.HISTORY_SCHEMA.split(", ")) if t not in ("timestamp", "date", "string")])
    rnd = random.Random(4)
    series = {"short": 30, "exact": 40, "long": 41, "longer": 3000}  # made-up random walks over four days
    rows = [(s, 1_700_000_000 + 100 * k + rnd.randrange(90), rnd.randrange(1, 30)) for s, n in series.items() for k in range(n)]
    points = spark.createDataFrame(rows, "symbol string, x long, y int").select(
        "symbol", F.timestamp_seconds(F.col("x") - 10).alias("window_start"), F.timestamp_seconds("x").alias("window_end"),
        F.col("y").cast("decimal(18,6)").alias("vwap"), F.lit(1).cast("decimal(18,8)").alias("qtySum"))
    others = stored.drop("vwap", "qtySum").withColumns(
        {c: F.lit(None).cast("timestamp") for c in ("eventTimeMin", "eventTimeMax", "emitTime")}).withColumn("window_date", F.lit(None).cast("date"))
    got = defaultdict(list)
    for r in downsampling.chart_points(points.join(others), 40).select("symbol", F.unix_seconds("window_end"), "vwap").collect():
        got[r[0]].append((r[1], int(r[2])))
    for s in series:
        assert sorted(got[s]) == thinned_by_hand([(x, y) for t, x, y in rows if t == s], 40), s


def test_catalog_table(spark):
    days = {r.window_date: r for r in jobs.history_catalog(spark, data_dir("sf0.001")).collect()}
    rows = jobs.stored_history(spark, data_dir("sf0.001")).unionByName(jobs.topic_history_rows(spark, data_dir("sf0.001")))
    wanted = rows.groupBy("window_date").agg(
        F.count("*"), F.countDistinct("symbol", "window_start"), F.countDistinct("symbol"), F.min("window_end"), F.max("window_end"))
    assert {tuple(r) for r in days.values()} == {tuple(r) for r in wanted.collect()}
    day = min(days)
    plan = spark.sql(f"SELECT * FROM agg.vwap WHERE window_date = DATE'{day}'")
    assert plan.count() == days[day].stored_rows and len(plan.inputFiles()) < len(spark.table("agg.vwap").inputFiles()) or len(days) == 1
    catalog.define_history(spark, jobs.run_folder(spark, "catalog"), reset=True)
    assert spark.table("agg.vwap").count() == 0 and catalog.stored_days(spark).count() == 0
    spark.sql("CREATE TABLE IF NOT EXISTS agg.owned (x int) USING parquet")
    with pytest.raises(ValueError):
        catalog.define_history(spark, "unused", "agg.owned", reset=True)


def test_drop_log(spark, tmp_path):
    rows = made_up_stream(seed=9)
    records = timed_records(spark, rows).persist()
    for _ in vwap_stream.replay_in_arrival_order(records, f"{tmp_path}/raw", 10):
        vwap_stream.run_exact_vwap(spark, f"{tmp_path}/raw", f"{tmp_path}/work", logged=True)
    batches = defaultdict(list)
    for r in rows:
        batches[r[4] // 10_000].append(r[1])
    wanted, high = [], None
    for _, times in sorted(batches.items()):
        mark = None if high is None else high - 3000
        lost = [0 if mark is None else sum((t // 1000 - k + 10) * 1000 <= mark for k in range(10)) for t in times]
        wanted.append((len(times), 0, len(times), mark, sum(lost), lost.count(10)))
        high = max(times + ([] if high is None else [high]))
    log = vwap_stream.late_drop_log(spark, str(tmp_path / "work")).orderBy("first_arrival_ms").drop("first_arrival_ms")
    assert [tuple(r) for r in log.collect()] == wanted and sum(w[4] for w in wanted) > 0
