"""Sums over time ranges against direct sums over all trades."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import B, trades_df
from tickwise.operators import ranges


def some_trades(seed, n=400):
    """Made-up trades of two symbols within seven minutes, several in some milliseconds."""
    rnd = random.Random(seed)
    return [(rnd.choice("XXXY"), B + rnd.randrange(0, 420_000, 7), Decimal(rnd.randint(10**10, 10**11)) / 10**8,
             Decimal(rnd.randint(1, 10**9)) / 10**8, B) for _ in range(n)]


def test_range_vwaps_equal_direct_sums(spark):
    rows = some_trades(1) + [("X", B + 5, None, 1, B), ("X", B + 5, 1, None, B)]
    rnd = random.Random(2)
    wanted = [("X", B - 1, B + 10**9), ("X", B + 7, B + 7), ("Z", B, B + 9), ("X", B + 10**8, B + 10**9)]
    wanted += [(s, B + a, B + a + rnd.randrange(300_000)) for s in "XY" for a in rnd.sample(range(400_000), 60)]
    got = ranges.range_vwaps(trades_df(spark, rows), spark.createDataFrame(wanted, "symbol string, after_ms long, until_ms long"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(found) == len(wanted)
    for symbol, after, until in wanted:
        inside = [(p, q) for s, t, p, q, _ in rows if s == symbol and after < t <= until and p is not None and q is not None]
        count, volume, vwap = found[symbol, after, until]  # to the last digit
        assert (count, volume) == (len(inside), sum(q for _, q in inside))
        assert vwap is None if not inside else abs(vwap - sum(p * q for p, q in inside) / volume) <= Decimal("5.0001e-9")


def test_markouts_equal_direct_means(spark):
    rows = some_trades(3) + [("X", B + 5, 0, 1, B), ("X", B + 10**7, 1, -1, B)]
    df = trades_df(spark, rows).withColumn("is_buyer_maker", F.expr("offset % 3 = 0"))
    valid = [(s, t, p, q, k % 3 == 0) for k, (s, t, p, q, _) in enumerate(rows) if p > 0 and q > 0]
    last, moves = max(v[1] for v in valid), defaultdict(list)
    for s, t, p, q, seller in valid:
        for h in (1, 60, 300):
            inside = [(b, c) for a, u, b, c, _ in valid if a == s and t < u <= t + 1000 * h]
            if inside and t + 1000 * h <= last:
                v = sum(b * c for b, c in inside) / sum(c for _, c in inside)
                moves[s, "sell" if seller else "buy", h].append((float(10000 * (v - p) / p) * (-1 if seller else 1), float(p * q)))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ranges.trade_markouts(df, (1, 60, 300)).collect()}
    assert got.keys() == moves.keys()
    for key, found in moves.items():
        weight = sum(w for _, w in found)
        assert got[key][0] == len(found)
        assert math.isclose(got[key][1], sum(m for m, _ in found) / len(found), abs_tol=1e-7)
        assert math.isclose(got[key][2], sum(m * w for m, w in found) / weight, abs_tol=1e-7)


def test_markouts_order_one_row_per_millisecond_and_side(spark):
    """However many trades share a millisecond, the running totals are taken over their sums."""
    rows = [("X", B + k % 4, Decimal(k + 1), Decimal(1), B) for k in range(1000)] + [("X", B + 5000, Decimal(1), Decimal(1), B)]
    df = trades_df(spark, rows).withColumn("is_buyer_maker", F.expr("offset % 3 = 0"))
    ordered = spark.read.parquet(*ranges.trade_markouts(df, (1,)).inputFiles())
    assert ordered.count() <= 2 * 5
