"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every document becomes its set of distinct word shingles and a signature of
   ``COORDINATES`` minimum hashes. Documents with equal sets are one class from
   here on, so copies cost nothing later.
2. Each (coordinate, value) pair is a posting list. Two signatures that agree in
   at least ``t`` of ``k`` coordinates share one of their ``k - t + 1`` rarest
   pairs, so only those prefixes are posted.
3. Each posting list counts the agreeing coordinates of its members and keeps a
   link where at least ``t`` agree. Members that are already connected are
   skipped, so a list gives fewer links than it has members. Long lists are cut
   into blocks, and every pair of blocks meets in its own cell.
4. The linked classes form candidate groups. Each group compares full shingle
   sets, again in cells of bounded size, and keeps links that reach the wanted
   similarity. The connected components of these links are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.words import shingle_set, sorted_groups
from tickwise.session import materialize

COORDINATES = 32
MISS = 5e-4  # chance that a pair just at the wanted similarity agrees in too few coordinates
LIST_BLOCK = 1024  # members of a posting list or candidate group per block
SET_BLOCK = 2_000_000  # shingles of a candidate group per block

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def agreement_threshold(similarity: float) -> int:
    """The most coordinates that can be asked for while missing at most ``MISS`` of the pairs."""
    below = 0.0
    for t in range(COORDINATES + 1):
        below += math.comb(COORDINATES, t) * similarity**t * (1 - similarity) ** (COORDINATES - t)
        if below > MISS:
            return max(t, 1)
    return COORDINATES


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of ``COORDINATES`` hashes over a non-empty shingle set."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096, None] * _FACTORS + _SHIFTS
        np.minimum(least, (part >> np.uint64(32)).min(axis=0), out=least)
    return least.astype("<u4")


def _features(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), length)
                sizes.append(len(shingles))
                digests.append(np.array([shingles.sum(), (shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum()],
                                        "<u8").tobytes() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])
    return run


def _spanning(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked(i, others)`` connects among 0..n-1, each new member once."""
    rest = np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = linked(i, rest)
            for j in rest[hit]:
                yield i, int(j)
                reached.append(int(j))
            rest = rest[~hit]


def _agreeing(t: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per cell of a posting list: links between signatures that agree in at least ``t`` coordinates."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["token", "low", "high"]):
            ids = cell["id"]
            if len(ids) < 2:
                continue
            values = np.frombuffer(b"".join(cell["signature"]), "<u4").reshape(len(ids), COORDINATES)
            size = np.array(cell["n_shingles"])

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                near = 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
                return near & ((values[rest] == values[i]).sum(axis=1) >= t)

            if links := list(_spanning(len(ids), linked)):
                yield _links(ids, links)
    return run


def _links(ids: list[int], links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[i] for i, _ in links], pa.int64()), pa.array([ids[j] for _, j in links], pa.int64())],
        ["first", "second"])


class _SetIndex:
    """Sizes of the intersections of one set with many others, from posting lists over their members."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        owner = np.repeat(np.arange(len(members)), [len(sets[i]) for i in members])
        values = np.concatenate([sets[i] for i in members])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]

    def common(self, shingles: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.values, shingles, "left")
        high = np.searchsorted(self.values, shingles, "right")
        hit = np.flatnonzero(high > low)
        lists = [self.owner[low[k]:high[k]] for k in hit]
        return np.bincount(np.concatenate(lists) if lists else np.empty(0, int), minlength=len(self.members))


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is at least ``percent`` / 100."""
    size = np.array([len(s) for s in sets])
    index: list[_SetIndex] = []

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if not index or len(index[0].members) > 2 * len(rest):
            index[:] = [_SetIndex(sets, rest)]
        common = index[0].common(sets[i])[np.searchsorted(index[0].members, rest)]
        return 100 * common >= percent * (size[rest] + size[i] - common)

    return list(_spanning(len(sets), linked))


def _confirmed(length: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per cell of a candidate group: links between full shingle sets that are similar enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(_as_sets(batches, length), ["root", "low", "high"]):
            sets = [np.frombuffer(s, "<u8") for s in cell["shingles"]]
            if links := similar_sets(sets, percent):
                yield _links(cell["id"], links)
    return run


def _as_sets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingle_set(t.as_py(), length).tobytes() for t in batch.column("text")], pa.large_binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in ("root", "low", "high", "id")] + [sets], ["root", "low", "high", "id", "shingles"])


def _cells(df: DataFrame, blocks: Column) -> DataFrame:
    """Deal each row's block to every cell it shares with another block: columns ``low`` and ``high``."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    df = df.withColumn("blocks", F.greatest(blocks.cast("long"), F.lit(1))).withColumn("own", own)
    cell = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                 lambda j: F.struct(F.least("own", j).alias("low"), F.greatest("own", j).alias("high"))))
    return df.withColumn("cell", cell).select(
        *[c for c in df.columns if c not in ("blocks", "own")], "cell.low", "cell.high")


def _per_cell(df: DataFrame, key: str, run: Callable) -> DataFrame:
    return (df.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "id")
            .mapInArrow(run, "first long, second long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (true
    for that smallest document). Other input columns are ignored. Texts that are
    null or hold no word are linked with nothing. Rows with a null id are left
    unlinked: their ``component_id`` is null and they are kept. Rows that repeat
    an id may be linked through any of their texts.
    """
    t = agreement_threshold(percent / 100)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    features = materialize(rows.mapInArrow(
        _features(shingle_words), "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    classes = materialize(
        features.where("doc_id is not null and digest is not null").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("c"))
        .select("digest", F.col("c.doc_id").alias("id"), "c.n_shingles", "c.signature"), "classes")

    prefix = COORDINATES - t + 1
    value = lambda i: F.substring(F.col("signature"), i * 4 + 1, 4)
    tokens = classes.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: F.xxhash64(i, value(i)))).alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1")
    posted = (tokens.join(shared, "token").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("shared"))
              .select("id", F.slice("shared", 1, F.greatest(F.size("shared") - (COORDINATES - prefix), F.lit(0)))
                      .alias("rarest")))
    lists = (posted.join(classes.drop("digest"), "id").withColumn("posting", F.explode("rarest"))
             .select("posting.token", "posting.uses", "id", "n_shingles", "signature"))
    candidates = _per_cell(_cells(lists, F.ceil(F.col("uses") / LIST_BLOCK)).drop("uses"), "token",
                           _agreeing(t, percent))

    stars = components(candidates, "first", "second")
    groups = materialize(stars.union(stars.select("root", "root").distinct()).toDF("id", "root")
                         .join(classes.select("id", "n_shingles", "digest"), "id"), "groups")
    sizes = groups.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / LIST_BLOCK), F.ceil(F.sum("n_shingles") / SET_BLOCK)).alias("parts"))
    members = _cells(groups.join(sizes, "root").select("root", "id", "parts"), F.col("parts")).drop("parts")
    # members grow with the corpus, so the texts are always dealt by id and never joined by broadcasting
    members = members.hint("merge").join(rows.where("doc_id is not null").withColumnRenamed("doc_id", "id"), "id")
    links = components(_per_cell(members, "root", _confirmed(shingle_words, percent)), "first", "second")

    known = classes.select("digest", "id").join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("root", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (features.join(known, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                            percent: int = 80) -> DataFrame:
    """The documents, with one of each near-duplicate group kept: that with the smallest id."""
    groups = near_duplicates(docs, doc_id, text, shingle_words, percent)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs[doc_id].cast("long") == F.col("__dropped"), "left_anti")
