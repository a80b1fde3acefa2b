"""History jobs without reference SQL: upsert, reconciliation and frame quality, checked directly."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import history, quality
from tickwise.plans import jobs

LATEST = ["rawDataCount", "emitTime", "secFilled", "qtySum", "vwap"]


def latest_py(rows):
    best = {}
    for r in rows:
        k = (r["symbol"], r["window_start"])
        if k not in best or tuple(r[c] for c in LATEST) > tuple(best[k][c] for c in LATEST):
            best[k] = r
    return best


def test_upsert_keeps_latest_revision_and_is_idempotent(spark, tmp_path):
    tables = data_dir("sf0.001")
    existing = jobs.stored_history(spark, tables)
    incoming = jobs.topic_history_rows(spark, tables)
    merged = history.upsert(existing, incoming)
    want = latest_py(existing.collect() + incoming.collect())
    got = {(r["symbol"], r["window_start"]): r for r in merged.collect()}
    assert set(got) == set(want)
    assert all(tuple(got[k][c] for c in LATEST) == tuple(want[k][c] for c in LATEST) for k in want)
    again = history.upsert(merged, incoming)
    assert sorted(again.collect()) == sorted(merged.collect())
    table = jobs.history_upsert(spark, tables)
    assert table.count() == len(want)


def test_topic_diff_against_direct_comparison(spark):
    tables = data_dir("sf0.001")
    h = latest_py(jobs.stored_history(spark, tables).collect())
    t = latest_py(jobs.topic_history_rows(spark, tables).collect())
    hk = {(k[0], v["window_end"]): v for k, v in h.items()}
    tk = {(k[0], v["window_end"]): v for k, v in t.items()}
    lo = max(min(e for _, e in hk), min(e for _, e in tk))
    hi = min(max(e for _, e in hk), max(e for _, e in tk))
    want = {}
    for k in set(hk) | set(tk):
        if not lo <= k[1] <= hi:
            continue
        a, b = hk.get(k), tk.get(k)
        if b is None:
            want[k] = "history_only"
        elif a is None:
            want[k] = "topic_only"
        elif any(a[c] != b[c] for c in ("vwap", "qtySum", "rawDataCount", "secFilled")):
            want[k] = "different"
    got = {(r["symbol"], r["window_end"]): r["side"] for r in jobs.history_topic_diff(spark, tables).collect()}
    assert got == want


def test_frame_quality_against_python(spark):
    tables = data_dir("sf0.001")
    recs = jobs.trade_topic(spark, tables).orderBy("timestamp", "partition", "offset").collect()
    parsed = {(r["partition"], r["offset"]): r for r in jobs.parsed_trades(spark, tables).collect()}
    want = defaultdict(Counter)
    seen = set()
    for r in recs:
        v = r["value"]
        sym = None
        if v is not None:
            try:
                obj = json.loads(bytes(v).decode("utf-8"))
                if isinstance(obj, dict) and obj.get("s") is not None:
                    sym = obj["s"] if isinstance(obj["s"], str) else json.dumps(obj["s"], separators=(",", ":"))
            except ValueError:
                pass
        c = want[sym]
        c["frames"] += 1
        p = parsed.get((r["partition"], r["offset"]))
        if p is None:
            c["bad"] += 1
        else:
            c["unpriced"] += p["price"] is None or p["quantity"] is None
            c["non_positive_qty"] += p["quantity"] is not None and p["quantity"] <= 0
            c["time_fallback"] += p["trade_time_ms"] <= 0
        if v is not None:
            digest = hashlib.sha256(bytes(v)).hexdigest()
            c["replayed"] += digest in seen
            seen.add(digest)
        if sym is not None:
            c["non_canonical"] += sym != sym.strip().upper()
    cols = ["frames", "bad", "unpriced", "non_positive_qty", "time_fallback", "replayed", "non_canonical"]
    got = {r["symbol"]: tuple(r[c] for c in cols) for r in quality.frame_quality_report(jobs.trade_topic(spark, tables)).collect()}
    assert got == {s: tuple(c[k] for k in cols) for s, c in want.items()}


def _clock_free_history(df):
    return sorted(df.drop("emitTime", "eventToEmitLatencyMs", "firstIngestToEmitLatencyMs",
                          "lastIngestToEmitLatencyMs").collect())


def test_history_restart_equals_uninterrupted_load(spark):
    tables = data_dir("sf0.001")
    assert sorted(jobs.history_load_restart(spark, tables, slice_s=300).collect()) == sorted(jobs.history_load(spark, tables).collect())


def test_stream_restart_equals_uninterrupted_stream(spark):
    from tickwise.streaming.vwap_stream import clock_free
    tables = data_dir("sf0.001")
    restarted = sorted(clock_free(jobs.stream_restart(spark, tables, slice_s=300)).collect())
    straight = sorted(clock_free(jobs.sliding_vwap_stream(spark, tables)).collect())
    assert restarted == straight and len(straight) > 0


def history_row(symbol, day, count, start=0):
    """A made-up history row whose window starts ``start`` seconds after a fixed moment."""
    return (f"SELECT '{symbol}' symbol, timestamp_seconds({1_700_000_000 + start}) window_start, "
            f"timestamp_seconds({1_700_000_010 + start}) window_end, {count} rawDataCount, DATE'{day}' window_date")


def history_table(spark, *rows):
    df = spark.sql(" UNION ALL ".join(rows))
    for column in history.HISTORY_SCHEMA.split(", "):
        name, kind = column.split(" ", 1)
        df = df.withColumn(name, F.col(name).cast(kind) if name in df.columns else F.lit(None).cast(kind))
    return df.select(*history.HISTORY_COLUMNS)


def test_merge_moves_windows_between_days_and_leaves_others_alone(spark, tmp_path):
    path = str(tmp_path / "history")
    history.write_history(history_table(
        spark, history_row("A", "2024-01-01", 1), history_row("B", "2024-01-02", 5), history_row("C", "2024-01-03", 2),
        history_row("C", "2024-01-03", 2, start=1)), path)
    untouched = {f for f in spark.read.parquet(path).inputFiles() if "2024-01-02" in f}
    incoming = history_table(spark, history_row("A", "2024-01-03", 9), history_row("B", "2024-01-02", 4),
                             history_row("C", "2024-01-03", 3))
    for _ in range(2):
        history.merge_history(incoming, path)
        stored = history.read_history(spark, path).select("symbol", F.col("window_date").cast("string"), "rawDataCount")
        assert sorted(map(tuple, stored.collect())) == [
            ("A", "2024-01-03", 9), ("B", "2024-01-02", 5), ("C", "2024-01-03", 2), ("C", "2024-01-03", 3)]
    assert untouched <= set(spark.read.parquet(path).inputFiles())
