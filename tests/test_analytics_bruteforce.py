"""Jobs without reference SQL, checked against direct Python computations on the same trades."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import analytics, results, windows
from tickwise.plans import jobs
from tickwise.sources.topic import read_topic


@pytest.fixture(scope="module")
def trades(spark):
    return jobs.parsed_trades(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def rows(trades):
    return trades.collect()


def per_second_vwap(rows, positive_price=False):
    acc = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in rows:
        if r["price"] is None or r["quantity"] is None or r["quantity"] <= 0:
            continue
        if positive_price and r["price"] <= 0:
            continue
        a = acc[(r["symbol"], r["ts_ms"] // 1000)]
        a[0] += r["price"] * r["quantity"]
        a[1] += r["quantity"]
    return {k: float(n / q) for k, (n, q) in acc.items()}


def test_ewma_matches_recursion(trades, rows):
    v = per_second_vwap(rows)
    want = {}
    by_sym = defaultdict(list)
    for (s, t), x in v.items():
        by_sym[s].append((t, x))
    for s, pts in by_sym.items():
        e, prev = None, None
        for t, x in sorted(pts):
            e = x if e is None else e + (1 - math.exp(-(t - prev) / 60)) * (x - e)
            prev = t
            want[(s, t)] = e
    got = {(r["symbol"], r["second"]): r["ewma"] for r in analytics.ewma_vwap(trades).collect()}
    assert set(got) == set(want)
    for k, e in want.items():
        assert got[k] == pytest.approx(e, rel=1e-9, abs=1e-9)


def test_bands_match_two_pass(trades, rows):
    win = defaultdict(list)
    for r in rows:
        if r["price"] is None or r["quantity"] is None or r["quantity"] <= 0:
            continue
        sec = r["ts_ms"] // 1000
        for k in range(10):
            win[(r["symbol"], (sec - k) * 1000)].append((float(r["price"]), float(r["quantity"])))
    got = {(r["symbol"], r["window_start_ms"]): r for r in analytics.vwap_bands(trades).collect()}
    assert set(got) == set(win)
    for k, pq in win.items():
        w = sum(q for _, q in pq)
        m = sum(p * q for p, q in pq) / w
        sd = math.sqrt(sum(q * (p - m) ** 2 for p, q in pq) / w)
        assert got[k]["trades"] == len(pq)
        assert got[k]["vwap"] == pytest.approx(m, rel=1e-12)
        assert got[k]["stdev"] == pytest.approx(sd, rel=1e-6, abs=1e-9 * m)


def test_anchored_vwap_is_running_daily_sum(trades, rows):
    got = analytics.anchored_vwap(trades).collect()
    days = {(r["symbol"], r["sec"]): r["day"] for r in got}
    acc = defaultdict(lambda: [Decimal(0), Decimal(0)])
    secs = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in rows:
        if r["price"] is None or r["quantity"] is None:
            continue
        s = secs[(r["symbol"], r["ts_ms"] // 1000)]
        s[0] += r["quantity"]
        s[1] += r["price"] * r["quantity"]
    want = {}
    for (sym, sec) in sorted(secs):
        a = acc[(sym, days[(sym, sec)])]
        a[0] += secs[(sym, sec)][0]
        a[1] += secs[(sym, sec)][1]
        want[(sym, sec)] = (a[0], a[1])
    for r in got:
        q, n = want[(r["symbol"], r["sec"])]
        assert (r["cum_qty"], r["cum_notional"]) == (q, n)


def test_vwap_changes_follow_consecutive_windows(spark, trades):
    base = windows.sliding_vwap(trades).where(F.col("vwap").isNotNull()).collect()
    by_sym = defaultdict(list)
    for r in base:
        by_sym[r["symbol"]].append((r["window_end_ms"], r["vwap"]))
    want = {}
    for s, pts in by_sym.items():
        pts.sort()
        for (e0, v0), (e1, v1) in zip(pts, pts[1:]):
            want[(s, e1)] = (e0, v1 - v0, (e1 - e0) // 1000)
    got = {(r["symbol"], r["window_end_ms"]): (r["prev_end_ms"], r["change"], r["gap_s"])
           for r in analytics.vwap_changes(windows.sliding_vwap(trades)).collect()}
    assert got == want


def test_realized_volatility(trades, rows):
    v = per_second_vwap(rows, positive_price=True)
    mins = defaultdict(list)
    for (s, t), x in v.items():
        mins[(s, (t * 1000) // 60000 * 60000)].append((t, x))
    want = {}
    for k, pts in mins.items():
        pts.sort()
        r = [math.log(b / a) for (_, a), (_, b) in zip(pts, pts[1:])]
        if r:
            want[k] = (len(r), math.sqrt(sum(x * x for x in r)))
    got = {(r["symbol"], r["minute_ms"]): (r["n_returns"], r["rv"]) for r in analytics.realized_volatility(trades).collect()}
    assert set(got) == set(want)
    for k, (n, rv) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(rv, rel=1e-9, abs=1e-12)


def test_volume_anomalies_against_zero_filled_series(trades, rows):
    vol = defaultdict(Decimal)
    for r in rows:
        if r["price"] is not None and r["quantity"] is not None and r["quantity"] > 0:
            vol[(r["symbol"], r["ts_ms"] // 60000 * 60000)] += r["quantity"]
    want = set()
    by_sym = defaultdict(dict)
    for (s, m), q in vol.items():
        by_sym[s][m] = float(q)
    for s, series in by_sym.items():
        lo = min(series)
        for m, x in series.items():
            prev = [series.get(m - i * 60000, 0.0) for i in range(1, 61) if m - i * 60000 >= lo]
            if len(prev) < 10:
                continue
            mean = sum(prev) / len(prev)
            sd = math.sqrt(sum((p - mean) ** 2 for p in prev) / len(prev))
            if sd > 0 and (x - mean) / sd > 4:
                want.add((s, m))
    got = {(r["symbol"], r["minute_ms"]) for r in analytics.volume_anomalies(trades).collect()}
    assert got == want


def test_approximate_aggregates_within_bounds(trades, rows):
    lags = defaultdict(list)
    ids = defaultdict(set)
    counts = defaultdict(int)
    for r in rows:
        h = r["ts_ms"] // 3600000 * 3600000
        lags[(r["symbol"], h)].append(r["ingest_ms"] - r["ts_ms"])
        if r["trade_id"] > 0:
            ids[(r["symbol"], h)].add(r["trade_id"])
            counts[(r["symbol"], h)] += 1
    for r in analytics.approx_lag_quantiles(trades).collect():
        vals = sorted(lags[(r["symbol"], int(r["hour"].timestamp() * 1000))])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == r[col]]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)
    for r in analytics.approx_distinct_trades(trades).collect():
        key = (r["symbol"], int(r["hour"].timestamp() * 1000))
        exact = len(ids[key])
        assert r["trades"] == counts[key]
        assert abs(r["distinct_ids"] - exact) <= 0.05 * exact and r["distinct_ids"] <= r["trades"]


def test_heavy_hitters_bounds(trades, rows):
    per = defaultdict(lambda: defaultdict(int))
    for r in rows:
        per[r["ts_ms"] // 60000 * 60000][r["symbol"]] += 1
    got = {(r["minute_ms"], r["symbol"]): r["est_count"] for r in analytics.heavy_hitter_symbols(trades).collect()}
    for m, c in per.items():
        n = sum(c.values())
        for s, k in c.items():
            if k > 0.05 * n:
                assert abs(got[(m, s)] - k) <= 0.01 * n
            if k <= 0.04 * n:
                assert (m, s) not in got


def test_published_messages_read_back(spark, tmp_path):
    tables = data_dir("sf0.001")
    published = jobs.publish_results(spark, tables)
    parsed = results.parse_results(published.select(
        "key", "value", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp")))
    assert parsed.count() == published.count()
    assert parsed.where(F.col("key_text") != F.concat(F.col("symbol"), F.lit("|10"))).count() == 0


def test_raw_publish_round_trip(spark):
    tables = data_dir("sf0.001")
    sent = jobs.raw_publish(spark, tables)
    frames = jobs.table(spark, tables, "relay_frames")
    assert sent.count() == frames.count()
    joined = sent.join(frames, "frame_seq").where(F.col("value") != F.col("frame").cast("binary"))
    assert joined.count() == 0


def test_price_outliers_against_reference_windows(trades, rows):
    vw = {(r["symbol"], r["window_end_ms"]): r["vwap"] for r in windows.sliding_vwap(trades).collect()}
    want = set()
    for r in rows:
        if r["price"] is None:
            continue
        v = vw.get((r["symbol"], r["ts_ms"] // 1000 * 1000 + 1000))
        if v is not None and v > 0 and abs(r["price"] - v) > Decimal("0.05") * v:
            want.add((r["partition"], r["offset"]))
    got = {(r["partition"], r["offset"]) for r in analytics.price_outliers(trades, windows.sliding_vwap(trades)).collect()}
    assert got == want


def test_volume_profile_buckets_and_point_of_control(trades, rows):
    acc = defaultdict(lambda: [0, Decimal(0)])
    for r in rows:
        if r["price"] is None or r["price"] <= 0 or r["quantity"] is None:
            continue
        b = math.floor(math.log(float(r["price"])) / math.log(1.001))
        a = acc[(r["symbol"], r["ts_ms"] // 3600000 * 3600000, b)]
        a[0] += 1
        a[1] += r["quantity"]
    best = defaultdict(lambda: None)
    for (s, h, b), (_, q) in acc.items():
        best[(s, h)] = q if best[(s, h)] is None else max(best[(s, h)], q)
    got = {(r["symbol"], int(r["hour"].timestamp() * 1000), r["bucket"]): (r["trades"], r["qty"], r["poc"])
           for r in analytics.volume_profile(trades).collect()}
    want = {k: (n, q, q == best[(k[0], k[1])]) for k, (n, q) in acc.items()}
    assert got == want


def test_price_quantiles_within_rank_bounds(trades, rows):
    prices = defaultdict(list)
    for r in rows:
        if r["price"] is not None:
            prices[(r["symbol"], r["ts_ms"] // 60000 * 60000)].append(r["price"])
    for r in analytics.approx_price_quantiles(trades).collect():
        vals = sorted(prices[(r["symbol"], r["minute_ms"])])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(vals) if x == r[col]]
            assert any(abs(k - math.ceil(q * n)) <= max(1, 0.01 * n) for k in ranks)


def test_chunked_previous_row_and_running_max_match_plain_windows(spark):
    from pyspark.sql import Window
    import random
    rnd = random.Random(4)
    rows = [(rnd.choice("AB"), t, rnd.randint(0, 50)) for t in rnd.sample(range(200), 120)]
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    chunk = F.floor(F.col("t") / 7)
    got = analytics.with_previous(df, ["k"], "t", ["v"], chunk)
    got = analytics.running_max(got, ["k"], "t", "v", chunk, "vmax")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("vmax"))
    assert sorted(got.select("k", "t", "v", "prev_t", "prev_v", "vmax").collect()) == sorted(want.collect())
