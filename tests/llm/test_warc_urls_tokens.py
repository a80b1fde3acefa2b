"""Archives, dated URL lists and edit-aware token counts against plain Python."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tickwise.llm.token_counts import TokenTree, count_edited
from tickwise.llm.url_lists import judge_captures, patterns_of
from tickwise.llm.warc import read_archives, write_archives


def test_archives_round_trip(spark, tmp_path):
    pages = spark.read.parquet(data_dir("sf0.01") + "/pages.parquet")
    odd = spark.createDataFrame(
        [(None, None, None), (10**6, "http://x/é\r\ny", "é" * 60), (10**6 + 1, None, "é" * 60), (10**6 + 1, None, "é" * 60),
         (10**6 + 2, "u", "short"), (10**6 + 3, "u", "short"), (10**6 + 4, "u", "\r\n\r\n" * 100_000)], pages.schema)
    pages = pages.unionByName(odd).withColumn("digest", F.lit(1))
    manifest = write_archives(pages, str(tmp_path / "a"), file_bytes=20_000)
    assert manifest.count() > 3 and manifest.agg(F.sum("records")).first()[0] == pages.count()
    write_archives(pages, str(tmp_path / "b"), file_bytes=20_000)
    for r in manifest.collect():
        data = (tmp_path / "a" / r.file).read_bytes()
        assert data == (tmp_path / "b" / r.file).read_bytes() and hashlib.sha256(data).hexdigest() == r.sha256
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    want, first = [], {}
    rows = sorted(pages.collect(), key=lambda r: (r.page_id is None, r.page_id))
    for r in rows:
        first.setdefault(r.html, r.page_id)
    for r in rows:
        payload = (r.html or "").encode()
        other = len(payload) >= 100 and first[r.html] != r.page_id
        want.append((r.page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if other else "response",
                     first[r.html] if other else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in read_archives(spark, str(tmp_path / "a")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    write_archives(pages.where(F.lit(False)), str(tmp_path / "c"))
    assert read_archives(spark, str(tmp_path / "c")).count() == 0


def test_url_lists_as_of_fetch_time(spark):
    """Random entries and captures of invented hosts, judged one by one."""
    rng = random.Random(4)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    hosts = ["a.b.org", "b.org", "c.org", "www.c.org"]
    entries = [(rng.choice(hosts + ["b.org/x", "c.org/x/y", "org"]), rng.choice(["block", "allow", "drop", "odd", None]),
                day(rng.randrange(400))) for _ in range(150)] + [(None, "block", day(1)), ("b.org", "block", None)]
    captures = [(i, rng.choice(["http://", "https://me@", ""]) + rng.choice(hosts).upper() + rng.choice(["", ":80"])
                 + rng.choice(["", "/", "/x", "/x/y?q=/z", "/x/y/z#f"]), day(rng.randrange(-20, 450)), 1) for i in range(400)]
    captures += [(400, None, day(3), 1), (401, "http://b.org", None, 1), (402, "", day(3), 1), captures[0], captures[0]]
    df = spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp, allowed int")
    listed = spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp")
    patterns = {r.url: r.p for r in df.select("url", patterns_of(F.col("url")).alias("p")).collect()}
    assert patterns_of and spark.sql("select 'http://A.b.org:8/x/Y?z' u").select(patterns_of(F.col("u"))).first()[0] == [
        "a.b.org/x/Y", "a.b.org/x", "a.b.org", "b.org", "org"]
    strength = {"drop": 0, "allow": 1, "block": 2}

    def allowed(url, at):
        for pattern in (patterns.get(url) or []) if at else []:
            past = [(t, strength[a]) for p, a, t in entries if p == pattern and a in strength and t and t <= at]
            if past and max(past)[1]:
                return max(past)[1] == 1
        return True

    got = judge_captures(df, listed).collect()
    assert len(got) == len(captures)
    assert all(r.allowed == allowed(r.url, r.fetched_at) for r in got)
    assert 0 < sum(r.allowed for r in got) < len(got)
    assert all(r.allowed for r in judge_captures(df, listed.where(F.lit(False))).collect())
    assert judge_captures(df.where(F.lit(False)), listed).count() == 0


def test_listed_paths_keep_their_case(spark):
    """Invented entries: the host's case does not count, that of the path does."""
    listed = spark.sql("select ' Example.org/Wiki/Page' pattern, 'block' action, timestamp'2024-01-01' listed_at")
    captures = spark.sql("select explode(array('http://EXAMPLE.org/Wiki/Page?x', 'http://example.org/wiki/page')) url, "
                         "timestamp'2024-02-01' fetched_at")
    assert {r.url: r.allowed for r in judge_captures(captures, listed).collect()} == {
        "http://EXAMPLE.org/Wiki/Page?x": False, "http://example.org/wiki/page": True}


def test_spellings_of_an_entry_list_the_same(spark):
    """Invented entries, each the only one of its list."""
    captures = spark.sql("select explode(array('https://a.org/x/y?z', 'http://a.org/xy')) url, timestamp'2024-02-01' fetched_at")
    for spelling in ("a.org/x", "a.org/x/", "http://a.org/x", "a.org:80/x", " HTTPS://u@A.org/x#top "):
        listed = spark.createDataFrame([(spelling,)], "pattern string").selectExpr(
            "pattern", "'block' action", "timestamp'2024-01-01' listed_at")
        assert {r.url: r.allowed for r in judge_captures(captures, listed).collect()} == {
            "https://a.org/x/y?z": False, "http://a.org/xy": True}, spelling


def test_edited_counts_equal_full_encoding(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    rng = random.Random(8)
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(40).collect()]
    for text in texts + ["", "x", " " * 2000, "no-space" * 400]:
        tree = TokenTree(text, count)
        for _ in range(6):
            start = rng.randrange(len(text) + 2)
            end, new = start + rng.choice([0, 1, 5, 700]), rng.choice(["", " ", "new", " two words ", "z" * 600])
            text = text[:start] + new + text[end:]
            assert tree.replace(start, end, new) == count(text) and tree.text == text

    docs = spark.createDataFrame([(1, "one two", [(0, 3, "three four")]), (2, None, [(5, 9, "x")]), (None, "a", None),
                                  (3, "a b", [None, (None, None, None), (1, None, "c")])],
                                 "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    got = [(r.n_tokens, r.n_tokens_edited) for r in count_edited(docs).collect()]
    assert got == [(2, 3), (0, 1), (1, 1), (2, count("ac b"))]
    assert count_edited(docs.where(F.lit(False))).count() == 0
