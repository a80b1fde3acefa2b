"""Toxicity network: held-out accuracy on texts with planted words, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm.toxicity import OPERATING_POINT, best_cut, fit, score_documents


def labelled_rows(n, seed):
    """Made-up texts: those labelled 1 hold one of three telling words among ordinary ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(400)}" for _ in range(rng.randrange(20, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(["Grumblefoot", "snarkwit,", "dunderpate"])
        rows.append((i, " ".join(words), rng.choice(["en", "de"]), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    known = spark.createDataFrame(labelled_rows(2000, 1), schema)
    network = fit(known, known.select("doc_id", "toxic"))
    unseen = labelled_rows(500, 2)
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(unseen, schema), network).collect()}
    right = sum((got[i].score >= OPERATING_POINT) == bool(toxic) for i, _, _, toxic in unseen)
    assert right >= 0.97 * len(unseen)
    assert sum(got[i].toxic == bool(toxic) for i, _, _, toxic in unseen) >= 0.97 * len(unseen)

    odd = spark.createDataFrame(
        [(None, None, None, 1), (1, "", "xx", 1), (2, "calm " * 100_000 + "snarkwit", "en", 1), (2, "calm", "en", 1)],
        "doc_id long, text string, lang string, score int")
    rows = score_documents(odd, network).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert rows[2].score > OPERATING_POINT > rows[0].score
    assert score_documents(odd.where(F.lit(False)), network).count() == 0


def test_learns_from_long_texts(spark):
    """Made-up texts, every other one of 4,500 words."""
    rng = random.Random(6)
    rows = [(i, " ".join(["snarkwit"] * (i % 3 == 0) + [f"word{rng.randrange(50)}" for _ in range(4500 if i % 2 else 100)]),
             "en", int(i % 3 == 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    got = score_documents(known, fit(known, known.select("doc_id", "toxic"))).collect()
    assert sum((r.score >= OPERATING_POINT) == (r.doc_id % 3 == 0) for r in got) >= 590


def test_fit_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    docs = spark.createDataFrame([(1, "a b c", "en")], "doc_id long, text string, lang string")
    assert 0 <= score_documents(docs, fit(empty, empty)).first().score <= 1


def test_best_cut():
    assert 0.2 < best_cut(np.array([0.1, 0.9, 0.8, 0.2]), np.array([0, 1, 1, 0])) < 0.8
