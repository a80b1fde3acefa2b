"""Quality counts against plain Python, and the rule cascade."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.llm.quality import RULES, good_documents, order_rules, quality_report


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def check(docs, texts):
    for r in quality_report(docs).collect():
        text = texts[r.doc_id]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(text), r.doc_id
        lines = len([x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")])
        rejected = (got[0] < 50 or 100 * got[4] > 50 * got[0] or 10 * got[2] > got[1] or 2 * got[3] > lines)
        assert r.kept == (not rejected)


def test_counts_match_plain_python(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    check(docs, {r.doc_id: r.text for r in docs.collect()})


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "a a a a", "\n\nx\nx\n x\n", "😀 é x # *" * 20,
             "same line here\n" * 30 + "\x0b\x0c\r end", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    check(docs, dict(enumerate(texts)))
    assert good_documents(docs).columns == docs.columns
    assert quality_report(docs.where(F.lit(False))).count() == 0


def test_order_does_not_change_the_verdict(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    assert {r.name for r in order_rules(docs)} == {r.name for r in RULES}
    kept = {r.doc_id for r in good_documents(docs).collect()}
    assert kept == {r.doc_id for r in good_documents(docs, rules=RULES[::-1]).collect()}
    assert kept == {r.doc_id for r in quality_report(docs).where("kept").collect()}
