"""Lempel-Ziv fingerprints: estimates against exact phrase sets, and odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.llm.lz_fingerprints import add_fingerprints, likeness, phrases


def test_likeness_estimates_shared_phrases(spark):
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").limit(120).collect()]
    rng = random.Random(5)
    pairs = []
    for text in texts:
        other = rng.choice(texts)
        cut = rng.randrange(len(text) + 1)
        pairs.append((text, text[:cut] + other[:len(text) - cut]))
    df = spark.createDataFrame(pairs, "a string, b string")
    got = add_fingerprints(df.withColumns({"text": F.col("a"), "other": F.col("b")}), {"text": "x", "other": "y"})
    error = []
    for r in got.withColumn("near", likeness(F.col("x"), F.col("y"))).collect():
        a, b = set(phrases(r.a)), set(phrases(r.b))
        error.append(abs(r.near - len(a & b) / len(a | b)))
    assert sum(error) / len(error) < 0.06 and max(error) < 0.3


def plain_phrases(text):
    """The same parse without a tree: in each word, cut off the shortest beginning that is new."""
    found = []
    for word in re.findall(r"\s?\S+|\s", text):
        while new := next((word[:n] for n in range(1, len(word) + 1) if word[:n] not in found), None):
            found.append(new)
            word = word[len(new):]
    return found


def test_phrases_match_a_plain_parse():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices("ab \n", weights=[4, 3, 2, 1], k=rng.randrange(120)))
        assert phrases(text) == plain_phrases(text)


def test_one_inserted_character_changes_little():
    """Texts without spaces, made up from invented two-letter words in Chinese characters, and the same with spaces."""
    rng = random.Random(4)
    words = ["".join(chr(0x4E00 + rng.randrange(800)) for _ in range(2)) for _ in range(300)]
    for space in ("", " "):
        text = space.join(rng.choices(words, k=1500))
        for place in (0, 1, 700, len(text)):
            a, b = set(phrases(text)), set(phrases(text[:place] + "新" + text[place:]))
            assert len(a & b) / len(a | b) > 0.8


def test_odd_rows(spark):
    assert phrases("a a a a b") == ["a", " ", " a", " b"]
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "é" * 200_000), (4, "x" * 10)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, fingerprint string")
    got = add_fingerprints(docs, {"text": "fingerprint"}).collect()
    assert len(got) == 6 and all(len(r.fingerprint) == 512 for r in got)
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint == got[3].fingerprint
    assert add_fingerprints(docs.where(F.lit(False)), {"text": "fingerprint"}).count() == 0
    assert spark.range(1).select(likeness(F.lit(None), F.lit("a"))).first()[0] is None
