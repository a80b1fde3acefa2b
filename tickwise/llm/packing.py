"""Pack tokenized documents into as few fixed-size sequences as possible.

Only documents longer than a sequence are cut. Pieces of equal length are
interchangeable, so the packing is decided on the number of pieces per length:
at most one number for each length up to the sequence size, however large the
corpus. That summary is packed in three steps:

1. Martello-Toth dominance reduction fixes small sets of pieces for good. A
   piece that fills a sequence alone, or exactly with one other piece, can be
   placed so without loss; and where only one more piece fits, the longest that
   does dominates all others.
2. The rest is packed best fit, longest pieces first: each into the sequence
   that it leaves the least room in.
3. The result is a list of slots: the pieces of one length, from one rank to
   another, go to a run of sequences at one offset. Spark ranks the pieces of
   each length and joins them with their slots.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.subwords import word_encoder
from tickwise.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


@dataclass(frozen=True)
class Slot:
    """Pieces ``first_rank`` to ``first_rank + pieces - 1`` of ``length`` start at ``at`` in successive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    at: int


class _Plan:
    """Hands out pieces by length and sequences in runs."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left = size, dict(counts)
        self.used: dict[int, int] = defaultdict(int)
        self.lengths = sorted(n for n, c in counts.items() if c)
        self.slots: list[Slot] = []
        self.sequences = 0

    def put(self, length: int, pieces: int, sequence: int, at: int) -> None:
        self.slots.append(Slot(length, self.used[length], pieces, sequence, at))
        self.used[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            self.lengths.remove(length)

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def others(self, length: int) -> int:
        """How many pieces of a length there are beside the longest piece."""
        return self.left[length] - (length == self.lengths[-1])

    def partner(self, room: int) -> int | None:
        """The longest other piece that fits beside the longest one."""
        k = bisect.bisect_right(self.lengths, room)
        return next((n for n in reversed(self.lengths[max(k - 2, 0):k]) if self.others(n)), None)

    def two_fit(self, room: int) -> bool:
        """Whether two other pieces fit beside the longest one."""
        shortest = [n for n in self.lengths[:3] for _ in range(min(self.others(n), 2))][:2]
        return len(shortest) == 2 and sum(shortest) <= room


def _fix_dominating(plan: _Plan) -> None:
    """Fix the sets that dominate all others of their longest piece, until a longest piece has none."""
    for length in reversed(list(plan.lengths)):
        partner = plan.size - length
        if pieces := min(plan.left.get(length, 0), plan.left.get(partner, 0)) // (2 if partner == length else 1):
            first = plan.open(pieces)
            plan.put(length, pieces, first, 0)
            plan.put(partner, pieces, first, length)
    while plan.lengths:
        length = plan.lengths[-1]
        room = plan.size - length
        if plan.two_fit(room):
            return
        partner = plan.partner(room)
        pieces = plan.left[length]
        if partner:
            pieces = pieces // 2 if partner == length else min(pieces, plan.left[partner])
        first = plan.open(pieces)
        plan.put(length, pieces, first, 0)
        if partner:
            plan.put(partner, pieces, first, length)


def _best_fit(plan: _Plan) -> None:
    """Pack what is left, longest first, each piece where it leaves the least room."""
    rooms: list[int] = []  # sorted rooms of open sequences
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, number)

    def keep(room: int, first: int, number: int) -> None:
        if room:
            if not runs[room]:
                bisect.insort(rooms, room)
            runs[room].append((first, number))

    while plan.lengths:
        length = plan.lengths[-1]
        k = bisect.bisect_left(rooms, length)
        if k == len(rooms):
            each = plan.size // length  # equal pieces go side by side
            pieces = plan.left[length]
            for together, number in ((each, pieces // each), (pieces % each, 1)):
                if together and number:
                    first = plan.open(number)
                    for i in range(together):
                        plan.put(length, number, first, i * length)
                    keep(plan.size - together * length, first, number)
            continue
        room = rooms[k]
        first, number = runs[room].pop()
        if not runs[room]:
            rooms.pop(k)
        pieces = min(number, plan.left[length])
        plan.put(length, pieces, first, plan.size - room)
        keep(room - length, first, pieces)
        if number > pieces:
            keep(room, first + pieces, number - pieces)


def plan_slots(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> tuple[list[Slot], int]:
    """Slots for ``counts`` pieces per length, and the number of sequences they fill."""
    plan = _Plan(counts, size)
    _fix_dominating(plan)
    _best_fit(plan)
    return plan.slots, plan.sequences


def _pieces(vocabulary: str, size: int, with_ids: bool):
    """Tokenize, cut and number the pieces: ``rank`` counts a partition's pieces of each length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = word_encoder(vocabulary), defaultdict(int)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows: dict[str, list] = defaultdict(list)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    own = ids[start:start + size].tobytes()
                    length = len(own) // 4
                    values = (doc_id, piece, start, length, zlib.crc32(own), part, seen[length], own)
                    seen[length] += 1
                    for column, value in zip(_PIECE.names, values):
                        rows[column].append(value)
            if not with_ids:
                rows.pop("ids", None)
            if rows:
                yield pa.RecordBatch.from_pydict(rows, schema=_PIECE if with_ids else _PIECE.remove(7))
    return run


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("part", pa.int32()), ("rank", pa.int64()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    ``vocabulary`` is a tokenizer file that drops white space and lowers text, by
    default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``. A document is
    its token ids and an end mark; a null text is just the mark. Returns one row
    per piece: ``doc_id, piece, start`` (the document's tokens before it),
    ``length, ids_crc32, sequence_id, offset`` (its place there), and with
    ``with_ids`` the ``ids`` as little-endian unsigned 32-bit integers. Repeated
    rows are packed as often as they occur.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    pieces = materialize(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        .mapInArrow(_pieces(vocabulary, size, with_ids), schema + (", ids binary" if with_ids else "")), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = {r.length: r.pieces for r in per_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots, _ = plan_slots(counts, size)

    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1))
    bases = per_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("base"))
    table = docs.sparkSession.createDataFrame(
        [(s.length, s.first_rank, s.pieces, s.first_sequence, s.at) for s in slots],
        "length long, first_rank long, pieces long, first_sequence long, offset long")
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))
    # the slots number a few for each of the lengths, whatever the number of documents
    placed = ranked.join(F.broadcast(table), "length").where("rank >= first_rank and rank < first_rank + pieces")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                         "offset", *(["ids"] if with_ids else []))
