"""Source mixing: targets, balance and odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.llm.source_mix import draw_copies, fill_targets, fly, land, mixed_documents


def test_flight_keeps_both_totals():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 5000) for _ in range(3000)]
    chances = [0.37] * len(sizes)
    flown = fly(sizes, chances, rng)
    assert sum(0 < c < 1 for c in flown) <= 2
    assert sum(flown) == pytest.approx(sum(chances), abs=1e-3)
    assert sum(s * c for s, c in zip(sizes, flown)) == pytest.approx(sum(s * c for s, c in zip(sizes, chances)), abs=1)
    assert set(land(sizes, flown)) <= {0.0, 1.0}
    assert sum(fly([7] * 100, [0.5] * 100, rng)) == pytest.approx(50)


def test_targets_are_capped_and_reshared(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 2.0), ("c", 1000, 3.0), ("d", 0, 1.0)],
                                    "source string, source_size long, weight double")
    got = {r.source: r.target for r in fill_targets(sources).collect()}
    assert got["a"] == 30 and got["b"] == 300 and got["c"] == pytest.approx(780) and got["d"] == 0


def test_mix_of_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    source = {r.doc_id: r.source for r in docs.collect()}
    got = draw_copies(docs).collect()
    assert len(got) == len(source)
    taken, most, target = Counter(), defaultdict(int), {}
    for r in got:
        taken[source[r.doc_id]] += r.size * r.copies
        most[source[r.doc_id]] = max(most[source[r.doc_id]], r.size)
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    for s, wanted in target.items():
        assert abs(taken[s] - wanted) <= max(most[s], 0.02 * wanted), s
    again = {(r.doc_id, r.copies) for r in draw_copies(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    mix = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert mix == +Counter({r.doc_id: r.copies for r in got})


def test_odd_rows(spark):
    rows = [(1, "a b", None, 1), (1, "a b", None, 1), (1, "a b c", "x", 1), (None, "d", "x", 1), (None, None, "x", 1),
            (2, "", "y", 1), (3, None, "y", 1), (4, "w " * 100_000, "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = draw_copies(docs).collect()
    assert len(got) == len(rows)
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in got)
    assert draw_copies(docs.where(F.lit(False))).count() == 0
