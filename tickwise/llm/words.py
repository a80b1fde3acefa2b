"""Word-level helpers shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, newline, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text_or_empty(text))).cast("long")


def lowered_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes with A-Z in lower case; other letters stay as they are."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``length`` words.

    A text with fewer words gives one hash, of its whole word sequence; a text
    without words gives none.
    """
    words = lowered_words(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - length + 1
    run = one[:n].copy()
    for k in range(1, length):
        run = _mixed(run) + one[k:k + n]
    return np.unique(_mixed(run))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """Cut a stream of rows, sorted by ``keys``, into one dict of column lists per key."""
    group: dict[str, list] = {}
    current = None
    for batch in batches:
        rows = batch.to_pydict()
        names = list(rows)
        marks = list(zip(*(rows[k] for k in keys)))
        start = 0
        while start < len(marks):
            end = start + 1
            while end < len(marks) and marks[end] == marks[start]:
                end += 1
            if marks[start] != current:
                if group:
                    yield group
                group, current = {n: [] for n in names}, marks[start]
            for n in names:
                group[n].extend(rows[n][start:end])
            start = end
    if group:
        yield group
