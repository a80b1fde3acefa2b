"""Late data: the replayed streaming rules against a direct, trade-by-trade simulation."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import B, frame, records_df, trades_df
from tickwise.operators import arrival, trades
from tickwise.streaming import vwap_stream

CLOCK = ["emit_ms", "event_latency_ms", "first_ingest_latency_ms", "last_ingest_latency_ms"]


def made_up_stream(seed=7, n=400):
    """Made-up trades for three symbols; a few arrive seconds or minutes late."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        ts = B + i * 150 + rnd.randint(0, 100)
        delay = rnd.choice([20, 40, 80, 1500, 2500, 3500, 9000]) if rnd.random() < 0.15 else rnd.randint(5, 200)
        price = None if rnd.random() < 0.03 else Decimal(rnd.randint(9000, 11000)) / 100
        qty = Decimal(rnd.randint(-20, 500)) / 10
        out.append((rnd.choice(["AAA", "BBB", "CCC"]), ts, price, qty, ts + delay, i % 2, i))
    return out


def simulate(rows, delay=2000, lateness=1000):
    order = sorted(rows, key=lambda r: (r[4], r[5], r[6]))
    m = None
    pairs = []  # (symbol, start, phase, row, arrival index)
    for idx, r in enumerate(order):
        sec = r[1] // 1000
        for k in range(10):
            start = (sec - k) * 1000
            end = start + 10000
            if m is None or m < end + delay:
                phase = "on"
            elif m < end + delay + lateness:
                phase = "late"
            else:
                phase = "drop"
            pairs.append((r[0], start, phase, r, idx, m))
        m = r[1] if m is None else max(m, r[1])
    return pairs, max(r[1] for r in rows), order


def summarise(rows):
    priced = [r for r in rows if r[2] is not None and r[3] is not None]
    qty = sum((r[3] for r in priced), Decimal(0))
    return len(rows), qty, len({r[1] // 1000 for r in rows})


def test_stream_replay_matches_simulation(spark):
    rows = made_up_stream()
    pairs, horizon, _ = simulate(rows)
    kept = defaultdict(list)
    for sym, start, phase, r, _, _ in pairs:
        if phase != "drop":
            kept[(sym, start)].append(r)
    want = {}
    for (sym, start), rs in kept.items():
        cnt, qty, secs = summarise(rs)
        if start + 10000 + 3000 <= horizon and qty >= 0:
            want[(sym, start)] = (cnt, qty, secs)
    got = {(r["symbol"], r["window_start_ms"]): (r["trade_count"], r["qty_sum"], r["sec_filled"])
           for r in arrival.streamed_vwap(trades_df(spark, rows)).collect()}
    assert got == want


def test_phases_match_simulation(spark):
    rows = made_up_stream(seed=11)
    pairs, _, _ = simulate(rows)
    want = defaultdict(lambda: [0, 0, 0])
    for _, _, phase, r, _, _ in pairs:
        want[(r[5], r[6])][["on", "late", "drop"].index(phase)] += 1
    got = {(r["partition"], r["offset"]): [r["on_time"], r["late"], r["dropped"]]
           for r in arrival.arrival_phases(trades_df(spark, rows)).collect()}
    assert got == dict(want)


def test_late_revisions_match_simulation(spark):
    rows = made_up_stream(seed=3)
    pairs, _, order = simulate(rows)
    max_m = None
    for _, _, _, _, _, m in pairs:
        if m is not None:
            max_m = m if max_m is None else max(max_m, m)
    by_window = defaultdict(list)
    for p in pairs:
        by_window[(p[0], p[1])].append(p)
    want = {}
    for (sym, start), ps in by_window.items():
        end = start + 10000
        if max_m is None or max_m < end + 2000:
            continue
        on = [p[3] for p in ps if p[2] == "on"]
        late = sorted((p for p in ps if p[2] == "late"), key=lambda p: p[4])
        firings = ([on] if on else []) + [on + [q[3] for q in late[:i + 1]] for i in range(len(late))]
        for rev, rs in enumerate(firings):
            cnt, qty, secs = summarise(rs)
            if qty >= 0:
                want[(sym, start, rev)] = (cnt, qty, secs)
    got = {(r["symbol"], r["window_start_ms"], r["revision"]): (r["trade_count"], r["qty_sum"], r["sec_filled"])
           for r in arrival.late_revisions(trades_df(spark, rows)).collect()}
    assert got == want


def test_exact_stream_matches_replay(spark, tmp_path):
    rows = made_up_stream(seed=5, n=250)
    order = sorted(rows, key=lambda r: r[4])
    values = [frame(e="trade", s=r[0], t=i + 1, p=None if r[2] is None else str(r[2]), q=str(r[3]), T=r[1])
              for i, r in enumerate(order)]
    recs = records_df(spark, values)
    ingest = {i: r[4] for i, r in enumerate(order)}
    stamp = F.create_map(*[v for i, ms in ingest.items() for v in (F.lit(i), F.lit(ms))])
    recs = recs.withColumn("timestamp", F.timestamp_millis(stamp[F.col("offset")]))
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    for _ in vwap_stream.replay_in_arrival_order(recs, topic, 20):
        vwap_stream.run_exact_vwap(spark, topic, work)
    streamed = vwap_stream.clock_free(vwap_stream.emitted_results(spark, work))
    batch = vwap_stream.clock_free(arrival.streamed_vwap(trades.parse_trades(recs)))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.count() > 0


def test_replayed_stream_batch_changes_nothing(spark, tmp_path):
    rows = made_up_stream(seed=9, n=120)
    order = sorted(rows, key=lambda r: r[4])
    values = [frame(e="trade", s=r[0], t=i + 1, p=None if r[2] is None else str(r[2]), q=str(r[3]), T=r[1])
              for i, r in enumerate(order)]
    recs = records_df(spark, values)
    first, second = recs.where("offset < 60"), recs.where("offset >= 60")
    work = str(tmp_path / "w")
    handler = vwap_stream.ExactVwapBatch(work)
    handler(first, 0)
    handler(second, 1)
    once = sorted(vwap_stream.clock_free(vwap_stream.emitted_results(spark, work)).collect())
    handler(second, 1)
    again = sorted(vwap_stream.clock_free(vwap_stream.emitted_results(spark, work)).collect())
    assert once == again and len(once) > 0


def timed_records(spark, rows):
    """Topic records of made-up trades, stamped with their arrival times."""
    order = sorted(rows, key=lambda r: (r[4], r[5], r[6]))
    recs = records_df(spark, [frame(e="trade", s=r[0], t=i + 1, p=None if r[2] is None else str(r[2]), q=str(r[3]),
                                    T=r[1]) for i, r in enumerate(order)])
    stamp = F.create_map(*[v for i, r in enumerate(order) for v in (F.lit(i), F.lit(r[4]))])
    return recs.withColumn("timestamp", F.timestamp_millis(stamp[F.col("offset")]))


def test_long_gated_windows_in_the_stream_match_the_batch(spark, tmp_path):
    rows = [(s, B + (ts - B) * 12, p, q, ing - ts + B + (ts - B) * 12, part, off)
            for s, ts, p, q, ing, part, off in made_up_stream(seed=21, n=200)]
    recs = timed_records(spark, rows)
    handler = vwap_stream.ExactVwapBatch(str(tmp_path / "w"), size_s=130, min_trades=20, min_volume=100, scale=2)
    handler(recs.where("offset < 90"), 0)
    handler(recs.where("offset >= 90"), 1)
    cols = ["symbol", "window_start_ms", "trade_count", "qty_sum", "sec_filled"]
    got = vwap_stream.emitted_results(spark, str(tmp_path / "w"))
    whole = arrival.streamed_vwap(trades.parse_trades(recs), size_s=130)
    want = whole.where("trade_count >= 20 and qty_sum >= 100")
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert 0 < got.count() < whole.count()
    assert got.agg(F.max("sec_filled")).first()[0] > 20


def test_missing_stream_state_is_an_error(spark, tmp_path):
    recs = timed_records(spark, made_up_stream(seed=2, n=20))
    with pytest.raises(AnalysisException):
        vwap_stream.ExactVwapBatch(str(tmp_path / "w"))(recs, 1)
