"""Mix sources to target weights by balanced sampling with the cube method.

A source that is to fill ``target`` words with documents of ``source_size``
words takes every document ``floor(target / source_size)`` times and draws the
rest: each document gets the same fractional inclusion probability, and the cube
method turns these into 0 or 1 while holding the source's number of documents
and its number of words.

The flight phase moves the probabilities of three documents at a time along the
null space of the two balancing equations, until one of them reaches 0 or 1. It
runs in blocks of bounded size, and each block leaves two undecided documents at
most. The undecided ones of all blocks meet again in fewer blocks, until a source
has a single one. Its last two documents land on the choice nearest to the totals.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import sorted_groups, word_count
from tickwise.session import materialize

MOST_COPIES = 3
BLOCK_ROWS = 4096
_EDGE = 1e-9


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight`` to one row per ``source``: the given weights in turn, by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))


def fill_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Share the sources' total size by ``weight``; adds ``target`` to ``source, source_size, weight``.

    No target exceeds ``most`` times its source's size; what is above is shared
    by weight among the others, again and again until none is above. Each pass
    is one aggregate and caps at least one more source than the pass before.
    """
    cap = F.col("source_size") * F.lit(float(most))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    share = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(share)
        capped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                     F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        following = (total - capped) / weight if weight else share
        if following <= share:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(share)))
        share = following


def fly(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move probabilities to 0 or 1, keeping their sum and the sum of probability times size; two may stay between."""
    chances, held = list(chances), []
    for k, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = (float(sizes[u]) for u in held)
        step = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        moves = [(u, d) for u, d in zip(held, step) if d]
        ahead = min((1 - chances[u]) / d if d > 0 else chances[u] / -d for u, d in moves)
        back = min(chances[u] / d if d > 0 else (1 - chances[u]) / -d for u, d in moves)
        move = ahead if rng.random() * (ahead + back) < back else -back
        for u, d in moves:
            chances[u] += move * d
        edge = min(held, key=lambda u: min(chances[u], 1 - chances[u]))
        for u in held:
            if u == edge or not _EDGE < chances[u] < 1 - _EDGE:
                chances[u] = float(chances[u] > 0.5)
        held = [u for u in held if 0 < chances[u] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Round the last undecided probabilities to the choice nearest to their expected size, then number."""
    held = [u for u, chance in enumerate(chances) if 0 < chance < 1]
    expected, number = sum(sizes[u] * chances[u] for u in held), sum(chances[u] for u in held)
    picks = itertools.product((0.0, 1.0), repeat=len(held))
    best = min(picks, key=lambda pick: (abs(sum(sizes[u] * p for u, p in zip(held, pick)) - expected),
                                        abs(sum(pick) - number)))
    chances = list(chances)
    for u, p in zip(held, best):
        chances[u] = p
    return chances


def _fly_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in sorted_groups(batches, ["key", "block"]):
        rng = random.Random(f"{block['key'][0]}:{block['block'][0]}:{len(block['size'])}")
        block["chance"] = fly(block["size"], block["chance"], rng)
        if block["blocks"][0] == 1:
            block["chance"] = land(block["size"], block["chance"])
        del block["block"], block["blocks"]
        yield pa.RecordBatch.from_pydict(block, schema=_FLOWN)


_FLOWN = pa.schema([("key", pa.string()), ("doc_id", pa.int64()), ("place", pa.int64()), ("size", pa.int64()),
                    ("copies", pa.int64()), ("chance", pa.float64()), ("source_size", pa.int64()),
                    ("target", pa.float64())])


def draw_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), doc_id: str = "doc_id", text: str = "text",
                source: str = "source", most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``doc_id, place, size, source_size, target, copies``.

    ``size`` is the number of words (null text: 0). Sources take ``weights`` in
    turn and share the size of all documents; a null source is a source of its
    own. ``place`` numbers the rows that share an id. Documents of a source
    without any word are not taken. The draw depends on the rows alone, so reruns agree.
    """
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("hash", "source")).cast("long")
    rows = materialize(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
                    F.xxhash64(F.col(text)).alias("hash"), word_count(F.col(text)).alias("size"))
        .withColumn("place", place), "sizes")
    sources = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                          "sources")
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key")
    times = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = fill_targets(cycled_weights(sources, weights), most).select(
        key, "source_size", "target", F.col("rows").alias("open"), times.alias("times"))
    level = rows.select(key, "doc_id", "place", "size").join(targets, "key").select(
        "key", "doc_id", "place", "size", F.floor("times").alias("copies"),
        (F.col("times") - F.floor("times")).alias("chance"), "source_size", "target", "open")
    decided = None
    while True:
        blocks = F.ceil(F.col("open") / BLOCK_ROWS)
        dealt = level.withColumn("blocks", blocks).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "place"), "blocks")).drop("open")
        level = materialize(dealt.repartition("key", "block")
                            .sortWithinPartitions("key", "block", F.xxhash64("place", "doc_id"), "doc_id", "place")
                            .mapInArrow(_fly_blocks, _sql_schema()), "flown")
        done = level.where("chance in (0, 1)")
        decided = done if decided is None else decided.union(done)
        level = level.where("chance not in (0, 1)")
        counts = level.groupBy("key").agg(F.count("*").alias("open"))
        if not counts.head(1):
            break
        level = level.join(counts, "key")
    return decided.select("doc_id", "place", "size", "source_size", "target",
                          (F.col("copies") + F.col("chance")).cast("long").alias("copies"))


def _sql_schema() -> str:
    kinds = {pa.string(): "string", pa.int64(): "long", pa.float64(): "double"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in _FLOWN)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), doc_id: str = "doc_id",
                    text: str = "text", source: str = "source", most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the documents with all their columns, each as often as it was drawn."""
    draws = draw_copies(docs, weights, doc_id, text, source, most).select(
        F.col("doc_id").alias("__id"), F.col("place").alias("__place"), F.col("copies").alias("__copies"))
    order = Window.partitionBy(F.col(doc_id).cast("long")).orderBy(F.xxhash64(F.col(text)), F.col(source).cast("string"))
    placed = docs.withColumn("__at", F.row_number().over(order))
    taken = placed.join(draws.where("__copies > 0"), F.col(doc_id).cast("long").eqNullSafe(F.col("__id"))
                        & (F.col("__at") == F.col("__place")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)
