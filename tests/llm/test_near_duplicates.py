"""Near-duplicate groups against a comparison of all pairs, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.llm.near_duplicates import agreement_threshold, near_duplicates, similar_sets, without_near_duplicates
from tickwise.llm.words import shingle_set


def brute_force(rows, length, percent):
    """Smallest reachable id per document, from comparing every pair of documents."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k:k + length]) for k in range(max(len(words) - length + 1, 1))} if words else set()
        sets[i] = runs
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                small, large = sorted((len(sets[a]), len(sets[b])))
                if 100 * small >= percent * large:
                    common = len(sets[a] & sets[b])
                    if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                        x, y = sorted((find(a), find(b)))
                        root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("length, percent", [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, length, percent):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates(docs, shingle_words=length, percent=percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, length, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_group_of_edited_copies(spark):
    """Copies with different numbers of changed words (made up for the test) link only through close ones."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(rows, 3, 85)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, " \t\n", 5), (4, "One two", 5), (5, "one TWO", 5), (5, "one two", 5),
            (None, "one two", 5), (6, "È one two three", 5), (7, "è one two three", 5), (8, "long " * 300_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(near_duplicates(docs, shingle_words=3).collect(), key=lambda r: (r.doc_id or 0, r.n_shingles))
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got] == [
        (None, 1, None, True),
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False),
        (6, 2, 6, True), (7, 2, 7, True), (8, 1, 8, True)]
    kept = without_near_duplicates(docs, shingle_words=3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 8]
    assert near_duplicates(docs.where(F.lit(False))).count() == 0


def test_similar_sets_and_threshold():
    sets = [shingle_set(t, 1) for t in ("a b c d e", "a b c d f", "a b c d e f", "x")]
    assert {frozenset(p) for p in similar_sets(sets, 80)} == {frozenset((0, 2)), frozenset((1, 2))}
    assert agreement_threshold(1.0) == 32 and 15 <= agreement_threshold(0.8) < agreement_threshold(0.9)
