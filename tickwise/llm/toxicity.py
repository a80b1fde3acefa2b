"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's lower-cased form is hashed to a row of the embedding table. Filters of
several widths slide over the embeddings, each filter keeps its largest response
over the whole text, and a logistic layer turns these into a score. The network
is trained in numpy on a bounded sample of labelled texts; scoring runs in Spark
over every text. Only words enter a score. Per language, a threshold is
calibrated on labelled texts that were kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import lowered_words
from tickwise.session import materialize

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
BUCKETS = 1 << 17
TRAINING_TEXTS = 12_000  # most labelled texts that are learned from
TRAINING_WORDS = 40_000_000  # most words that are learned from, over all these texts; they take four bytes each
EPOCHS = 6
LEAST_TEXTS = 10  # a word counts only if it occurs in so many training texts
OPERATING_POINT = 0.3  # the score at which a text counts as toxic
_STRIP = b".,;:!?\"'()[]*#$%&|<>"
_CHUNK = 1 << 14  # words convolved at a time


def word_buckets(text: str | None) -> np.ndarray:
    """One embedding row per word; row 0 is left to words that the network doesn't know."""
    words = lowered_words(text)
    hashed = (xxhash.xxh3_64_intdigest(w.strip(_STRIP)) for w in words)
    return (np.fromiter(hashed, np.uint64, len(words)) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32)


@dataclass
class TextNetwork:
    """Embeddings, one filter bank per width, a logistic layer, and what maps its output to scores."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: (width * DIMENSIONS, FILTERS)
    weights: np.ndarray
    bias: float = 0.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response over the text, and where it is; 0 and -1 where no response is positive."""
        best, place = np.zeros(len(self.weights), np.float32), np.full(len(self.weights), -1)
        known = self.embeddings[words]
        for k, (width, bank) in enumerate(zip(WIDTHS, self.filters)):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for start in range(0, len(words) - width + 1, _CHUNK):
                part = known[start:start + _CHUNK + width - 1]
                n = len(part) - width + 1
                response = sum(part[i:i + n] @ bank[i * DIMENSIONS:(i + 1) * DIMENSIONS] for i in range(width))
                at = response.argmax(axis=0)
                top = response[at, np.arange(FILTERS)]
                better = top > best[own]
                best[own] = np.where(better, top, best[own])
                place[own] = np.where(better, at + start, place[own])
        return best, place

    def score(self, words: np.ndarray) -> float:
        """0 to 1; ``OPERATING_POINT`` is where held-out texts were told apart best."""
        output = float(self.pooled(words)[0] @ self.weights) + self.bias - self.shift
        return float(1 / (1 + np.exp(-np.clip(output, -30, 30))))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> TextNetwork:
    """Fit the network by stochastic gradient steps with per-parameter step sizes (Adagrad)."""
    rng = np.random.default_rng(seed)
    seen = np.zeros(BUCKETS, np.int32)
    for words in texts:
        seen[np.unique(words)] += 1
    known = seen >= LEAST_TEXTS
    texts = [np.where(known[words], words, 0) for words in texts]
    net = TextNetwork(
        rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32) * known[:, None],
        [rng.normal(0, 0.5, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.5, FILTERS * len(WIDTHS)).astype(np.float32))
    steps = [np.full_like(net.embeddings, 1e-3), [np.full_like(f, 1e-3) for f in net.filters],
             np.full_like(net.weights, 1e-3)]
    rate, positive = 0.1, max(float(labels.mean()), 1e-3) if len(labels) else 0.5
    net.bias = float(np.log(positive / (1 - positive))) if positive < 1 else 1.0
    ones, zeros = np.flatnonzero(labels > 0.5), np.flatnonzero(labels <= 0.5)
    for _ in range(EPOCHS):
        # the rarer kind in full and four times as many of the other, drawn anew each time
        few, many = sorted((ones, zeros), key=len)
        for i in rng.permutation(np.concatenate([few, rng.permutation(many)[:4 * len(few) + 100]])):
            words = texts[i]
            best, place = net.pooled(words)
            output = float(best @ net.weights) + net.bias
            error = 1 / (1 + np.exp(-np.clip(output, -30, 30))) - labels[i]
            back = (error * net.weights).astype(np.float32)
            grad = error * best + 1e-4 * net.weights
            steps[2] += grad * grad
            net.weights -= rate * grad / np.sqrt(steps[2])
            net.bias -= 0.02 * error
            for k, width in enumerate(WIDTHS):
                hit = np.flatnonzero(place[k * FILTERS:(k + 1) * FILTERS] >= 0)
                if not len(hit):
                    continue
                own = hit + k * FILTERS
                span = words[place[own][:, None] + np.arange(width)]  # the words that each filter responded to
                bank = net.filters[k][:, hit].T
                down = (back[own][:, None] * bank).reshape(len(hit), width, DIMENSIONS) * (span > 0)[:, :, None]
                up = back[own][:, None] * net.embeddings[span].reshape(len(hit), -1) + 1e-4 * bank
                steps[1][k][:, hit] += (up * up).T
                net.filters[k][:, hit] -= (rate * up.T / np.sqrt(steps[1][k][:, hit]))
                np.add.at(steps[0], span, down * down)
                np.subtract.at(net.embeddings, span, rate * down / np.sqrt(steps[0][span]))
    return net


def best_cut(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The output from which texts should count as toxic, for the best F1 on the given texts."""
    order = np.argsort(-outputs, kind="stable")
    outputs, hits = outputs[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(outputs) + 1) + max(labels.sum(), 1))
    last = np.append(outputs[1:] < outputs[:-1], True)  # a cut can't part equal outputs
    k = int(np.argmax(np.where(last, f1, -1)))
    return float((outputs[k] + outputs[k + 1]) / 2) if k + 1 < len(outputs) else float(outputs[k])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        lang: str | None = "lang") -> TextNetwork:
    """Learn from ``TRAINING_TEXTS`` labelled texts at most, drawn by a hash of their id; a quarter of them calibrates.

    Texts of every length count. Should they hold more than ``TRAINING_WORDS`` words,
    fewer of them are drawn, again by a hash, the last one going beyond that number at most.
    Rows without an id or a label are left out. With fewer than two kinds of label every score is near their mean.
    """
    drawn = (labels.select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("label"))
             .where("__id is not null and label is not null").orderBy(F.xxhash64("__id"), "__id", "label").limit(TRAINING_TEXTS))
    rows = (docs.select(F.col(doc_id).alias("__id"), F.col(text).cast("string").alias("text"),
                        (F.col(lang) if lang else F.lit(None)).cast("string").alias("lang"))
            .join(F.broadcast(drawn), "__id").select("text", "label", "lang")  # as many rows as are learned from
            .mapInArrow(_hashed, "words binary, label double, lang string, draw long"))
    rows = materialize(rows.limit(TRAINING_TEXTS), "labelled_texts")
    sizes = rows.select("draw", (F.length("words") / 4).alias("size")).toPandas().sort_values("draw")
    within = sizes.draw[sizes["size"].cumsum() - sizes["size"] < TRAINING_WORDS]
    sample = rows.where(F.col("draw") <= int(within.max() if len(within) else 0)).toPandas().sort_values(
        ["draw", "label", "lang"], ignore_index=True)
    texts = [np.frombuffer(w, np.int32) for w in sample.words]
    labels = sample.label.to_numpy(np.float32)
    check = np.arange(len(texts)) % 4 == 3
    net = train([t for t, c in zip(texts, check) if not c], labels[~check])
    if check.any() and 0 < labels[check].sum() < check.sum():
        outputs = np.array([net.pooled(t)[0] @ net.weights + net.bias for t, c in zip(texts, check) if c])
        cut = best_cut(outputs, labels[check])
        net.shift = cut - float(np.log(OPERATING_POINT / (1 - OPERATING_POINT)))
        languages = sample.lang.fillna("").to_numpy()[check]
        for name in set(languages):
            own = languages == name
            if labels[check][own].sum() >= 20:
                net.thresholds[name] = float(1 / (1 + np.exp(net.shift - best_cut(outputs[own], labels[check][own]))))
    return net


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_buckets(t.as_py()) for t in batch.column("text")]
        data = [w.tobytes() for w in words]
        yield pa.RecordBatch.from_arrays(
            [pa.array(data, pa.binary()), batch.column("label"), batch.column("lang"),
             pa.array([xxhash.xxh3_64_intdigest(d) >> 1 for d in data], pa.int64())],
            ["words", "label", "lang", "draw"])


def score_documents(docs: DataFrame, network: TextNetwork, doc_id: str = "doc_id", text: str = "text",
                    lang: str | None = "lang") -> DataFrame:
    """Score every whole text: ``doc_id, score`` and ``toxic``, by the threshold of the row's language.

    The language picks the threshold only; it doesn't enter the score. Null and
    empty texts get the score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # its size is fixed by BUCKETS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            scores = [net.score(word_buckets(t.as_py())) for t in batch.column("text")]
            limits = [net.thresholds.get(name or "", OPERATING_POINT) for name in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array([s >= t for s, t in zip(scores, limits)], pa.bool_())], ["doc_id", "score", "toxic"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       (F.col(lang) if lang else F.lit(None)).cast("string").alias("lang")).mapInArrow(
        run, "doc_id long, score double, toxic boolean")
