"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of
characters that is not yet in the dictionary. Two texts that would compress well
together share many phrases. The phrases' hashes are dealt into bins, and the
fingerprint holds the minimum of each bin, so the share of equal minima
estimates how much of their phrases two texts have in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import let

BINS = 128
_EMPTY = "0000"
_WORD = re.compile(r"\s?\S+|\s")


def phrases(text: str) -> list[str]:
    """The distinct phrases of a text's Lempel-Ziv (1978) parse, in order.

    No phrase reaches beyond its word, so the parse falls back into step right
    after an edit. A word that gives no new phrase never will, and is passed over
    from then on.
    """
    found: dict[str, None] = {}
    known: set[str] = set()
    for word in _WORD.findall(text):
        if word in known:
            continue
        phrase, before = "", len(found)
        for character in word:
            phrase += character
            if phrase not in found:
                found[phrase] = None
                phrase = ""
        if len(found) == before:
            known.add(word)
    return list(found)


def fingerprint(text: str | None) -> str:
    """Four hexadecimal digits per bin, 0000 for an empty one; a null text counts as empty, and so are all its bins."""
    found = phrases(text or "")
    hashes = np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))
    bins, first = np.unique(hashes % np.uint64(BINS), return_index=True)
    minima = [_EMPTY] * BINS
    for b, least in zip(bins.tolist(), hashes[first].tolist()):
        minima[b] = f"{max(least >> 8 & 0xFFFF, 1):04x}"
    return "".join(minima)


def likeness(first: Column, second: Column) -> Column:
    """The share of equal minima among the bins that either fingerprint fills, 0 to 1.

    Two fingerprints without phrases are alike (1); the result is null if either is null.
    """
    empty = F.unhex(F.lit(_EMPTY))
    minimum = lambda digits, i: F.substring(digits, 2 * i + 1, 2)

    def share(both: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: (minimum(both["a"], i) != empty) | (minimum(both["b"], i) != empty))
        equal = let(filled, lambda bins: F.struct(F.size(bins).alias("filled"), F.size(F.filter(
            bins, lambda i: minimum(both["a"], i) == minimum(both["b"], i))).alias("equal")))
        return let(equal, lambda n: F.when(n["filled"] == 0, F.lit(1.0)).otherwise(F.try_divide(n["equal"], n["filled"])))

    digits = F.struct(F.unhex(first).alias("a"), F.unhex(second).alias("b"))
    return F.when(first.isNotNull() & second.isNotNull(), let(digits, share))


def add_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps each text column to its new name.

    Other columns stay, apart from any that has one of the new names. Every row
    is handled on its own, so repeated rows get equal fingerprints.
    """
    kept = [f for f in docs.schema if f.name not in texts and f.name not in texts.values()]
    docs = docs.select(*(f.name for f in kept), *(F.col(t).cast("string").alias(t) for t in texts))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([fingerprint(t.as_py()) for t in batch.column(name)], pa.string()) for name in texts]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + made,
                                             [f.name for f in kept] + list(texts.values()))

    schema = docs.select(*(f.name for f in kept)).schema
    for name in texts.values():
        schema = schema.add(name, "string")
    return docs.mapInArrow(run, schema)
