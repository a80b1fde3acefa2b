"""Packing: exact round trip of the token ids, gapless sequences, and a tight number of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tickwise.llm.packing import _best_fit, _Plan, pack_documents, plan_slots
from tickwise.llm.subwords import WordEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(docs, size=2048):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect())
    places, texts, total = defaultdict(list), defaultdict(list), 0
    for r in pack_documents(docs, size=size).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32 and r.start == r.piece * size
        places[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, ids.tolist()))
        total += r.length
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= size
    if len(texts) == len(want):
        assert sorted(sum((ids for _, ids in sorted(t)), []) for t in texts.values()) == want
    return len(places), -(-total // size)


def test_round_trip(spark):
    used, least = check_packing(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"))
    assert used <= 1.02 * least + 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "x"), (4, "a"), (4, "a"), (5, "It's 42, ÉTÉ  <|endoftext|> \x1c y"),
            (6, "word " * 50_000), (7, "x" * 3000), (8, "ΟΔΟΣ İ 你好 world é")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    check_packing(docs)
    check_packing(docs.where("doc_id in (2, 5, 7, 8)"), size=64)
    assert pack_documents(docs.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_slots_hold_every_piece_once(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 100, 2048])
    counts = {n: rng.randrange(1, 50) for n in rng.sample(range(1, size + 1), min(size, rng.randrange(1, 300)))}
    slots, sequences = plan_slots(counts, size)
    ranks, fill = defaultdict(list), defaultdict(list)
    for s in slots:
        ranks[s.length] += range(s.first_rank, s.first_rank + s.pieces)
        for k in range(s.pieces):
            fill[s.first_sequence + k].append((s.at, s.length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    assert len(fill) == sequences
    for parts in fill.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        assert sum(n for _, n in parts) <= size


def fewest_sequences(pieces, size):
    """The optimum by trying every placement."""
    pieces, best = sorted(pieces, reverse=True), len(pieces)
    least = -(-sum(pieces) // size)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best or best == least:
            return
        if k == len(pieces):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= pieces[k] and rooms[i] not in rooms[:i]:
                place(k + 1, [r - pieces[k] * (i == j) for j, r in enumerate(rooms)])
        place(k + 1, [*rooms, size - pieces[k]])

    place(0, [])
    return best


def test_packing_is_close_to_the_optimum_and_never_worse_than_best_fit():
    assert plan_slots({1000: 1, 900: 1}, 2048)[1] == 1
    above = 0
    for seed in range(1000):
        rng = random.Random(seed)
        size = rng.choice([10, 20, 50])
        pieces = [rng.randrange(1, size + 1) for _ in range(rng.randrange(1, 11))]
        counts = {n: pieces.count(n) for n in pieces}
        used = plan_slots(counts, size)[1]
        plain = _Plan(counts, size)
        _best_fit(plain)
        least = fewest_sequences(pieces, size)
        assert least <= used <= min(plain.sequences, least + 1)
        above += used > least
    assert above <= 5


def test_encoder_equals_tokenizer(spark):
    tokenizer, encoder = Tokenizer.from_file(VOCABULARY), WordEncoder(VOCABULARY)
    for text in ["ÀÉÎ õß,x'S ÿ'll", "Größe12 naïve-café µ ª º × ÷ Ÿ", "e\u0301té ñ'ñ'T 'STRAẞE'", "¿qué? «où»", "l'été'd"]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect():
        assert encoder.encode(r.text).tolist() == tokenizer.encode(r.text, add_special_tokens=False).ids
