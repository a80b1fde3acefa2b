"""K-means over embedding vectors that are stored as codes of their distinct pairs of components.

Vectors become whole numbers and are cut into pairs of neighbouring components.
Each block of vectors, one Arrow batch, keeps the distinct pairs at every
position in a dictionary and every vector as its codes, without loss. A round
computes the distance of each distinct pair from each centroid once per block;
a vector's distance is the sum of its pairs' distances, looked up by code, and
the centroids' new sums come from counts per code. All of this is whole-number
arithmetic, so results don't depend on how the rows are spread. Blocks have a
bounded size and never move; only sums per centroid do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.vectors import whole_vectors
from tickwise.session import materialize

_BLOCKS = "keys array<long>, codes binary, pairs array<binary>"


def _pairs_of(x: np.ndarray) -> Iterator[np.ndarray]:
    """Neighbouring components packed into one number each; a last single component is paired with 0."""
    for k in range(0, x.shape[1], 2):
        second = x[:, k + 1] if k + 1 < x.shape[1] else 0
        yield (x[:, k] << 32) | (second & 0xFFFFFFFF)


def _components_of(pairs: np.ndarray) -> np.ndarray:
    return np.stack([pairs >> 32, pairs.astype(np.int32).astype(np.int64)], axis=1)


class Block:
    """The vectors of one stored block: ``codes[p, i]`` is the place of vector i's pair p in ``pairs[p]``."""

    def __init__(self, row: dict):
        self.keys = row["keys"]
        self.codes = np.frombuffer(row["codes"], "<u4").reshape(-1, len(self.keys))
        self.pairs = [_components_of(np.frombuffer(p, "<i8")) for p in row["pairs"]]

    def vectors(self, places: list[int]) -> np.ndarray:
        return np.concatenate([p[c[places]] for p, c in zip(self.pairs, self.codes)], axis=1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest centroid of each vector, the first one of equals, and its squared distance."""
        total = np.zeros((len(self.keys), len(centroids)), np.int64)
        for k, (pairs, codes) in enumerate(zip(self.pairs, self.codes)):
            apart = pairs[:, None, :] - centroids[None, :, 2 * k:2 * k + 2]
            total += np.einsum("ijk,ijk->ij", apart, apart)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Per cluster its number of vectors, then the sums of their components."""
        parts = [np.bincount(cluster, minlength=clusters)[:, None]]
        for pairs, codes in zip(self.pairs, self.codes):
            counts = np.bincount(cluster * len(pairs) + codes, minlength=clusters * len(pairs))
            parts.append(counts.reshape(clusters, len(pairs)) @ pairs)
        return np.concatenate(parts, axis=1)


def encode_blocks(vectors: DataFrame, width: int, scale: int, key: str, vector: str) -> DataFrame:
    """Usable vectors as blocks of codes and dictionaries, one per Arrow batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, x = whole_vectors(batch.column("vector"), width, scale)
            if len(places):
                found = [np.unique(p, return_inverse=True) for p in _pairs_of(x)]
                yield pa.RecordBatch.from_pydict({
                    "keys": pa.array([batch.column("key").take(pa.array(places)).to_pylist()], pa.list_(pa.int64())),
                    "codes": [np.stack([codes for _, codes in found]).astype("<u4").tobytes()],
                    "pairs": [[pairs.astype("<i8").tobytes() for pairs, _ in found]]})

    return vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).mapInArrow(run, _BLOCKS)


def _over_blocks(blocks: DataFrame, rows: Callable[[Block], dict], schema: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(rows(Block(batch.slice(k, 1).to_pylist()[0])))

    return blocks.mapInArrow(run, schema)


def first_centroids(blocks: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:key`` has the smallest SHA-256 digests; those without a key come last."""

    def drawn(block: Block) -> dict:
        digest = [None if k is None else hashlib.sha256(f"{seed}:{k}".encode()).hexdigest() for k in block.keys]
        best = sorted(range(len(digest)), key=lambda i: (digest[i] is None, digest[i]))[:clusters]
        return {"digest": pa.array([digest[i] for i in best], pa.string()), "vector": block.vectors(best).tolist()}

    first = _over_blocks(blocks, drawn, "digest string, vector array<long>")
    rows = first.orderBy(F.col("digest").asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    clusters, columns = len(centroids), centroids.shape[1] + 1

    def totals(block: Block) -> dict:
        sums = block.sums(block.nearest(centroids)[0], clusters)
        return {"place": pa.array(range(sums.size), pa.int32()), "total": sums.ravel()}

    sums = np.zeros(clusters * columns, object)
    for row in _over_blocks(blocks, totals, "place int, total long").groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(19,0)")).alias("total")).collect():
        sums[row.place] = int(row.total)
    sums = sums.reshape(clusters, columns)
    return np.array([[s // n for s in total] if n else old.tolist()
                     for (n, *total), old in zip(sums, centroids)], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, width: int = 64,
                    scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest of ``clusters`` centroids for every vector of ``width`` components, after ``rounds`` of k-means.

    Components are ``floor(scale * value)``. Returns ``<key>, cluster, distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid`` (whole numbers). Of equally near
    centroids the one with the smaller number wins. Left out are null vectors,
    those of another length, and those with a null, non-finite or huge component
    (see :func:`tickwise.llm.vectors.whole_vectors`). Repeated rows all count,
    a null key is kept, and fewer vectors than clusters give fewer centroids.
    """
    blocks = materialize(encode_blocks(vectors, width, scale, key, vector), "vector_blocks")
    centroids = first_centroids(blocks, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(blocks, centroids)
    centroids = centroids.reshape(-1, width + width % 2)

    def assigned(block: Block) -> dict:
        cluster, distance = block.nearest(centroids)
        return {key: pa.array(block.keys, pa.int64()), "cluster": cluster.astype(np.int32), "distance": distance}

    rows = materialize(_over_blocks(blocks, assigned, f"`{key}` long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in rows.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    # one row per centroid, so the broadcast is bounded by their number
    about = rows.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c, :width].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(about), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
