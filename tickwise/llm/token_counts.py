"""Token counts that follow edits without encoding the whole text again.

A document is cut at spaces into segments, the leaves of a binary tree whose
nodes hold the number of characters and tokens below them. An edit finds the
segments it touches by their character sums, encodes these again, and updates
the sums on the way to the root. A segment starts with the space it was cut at;
an edit that could remove that space also covers the segment before.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.subwords import word_encoder

SEGMENT_CHARS = 512


class TokenTree:
    """Character and token sums of a text's segments, as a binary tree in arrays: node k has children 2k and 2k+1."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.text, self.count, self.encoded = text, count, 0
        cuts = [0]
        while (cut := text.find(" ", cuts[-1] + SEGMENT_CHARS)) > 0:
            cuts.append(cut)
        cuts.append(len(text))
        self.leaves = 1 << max(len(cuts) - 2, 0).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for k, (start, end) in enumerate(zip(cuts, cuts[1:]), self.leaves):
            self.chars[k], self.tokens[k] = end - start, count(text[start:end])
        for k in range(self.leaves - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of the characters from ``start`` to ``end``; returns the new total."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first, low = self.leaf_at(max(start - 1, 0))
        last, high = self.leaf_at(max(end - 1, start - 1, 0))
        high += self.chars[last]
        region = self.text[low:start] + new + self.text[end:high]
        self.text = self.text[:start] + new + self.text[end:]
        self.encoded += len(region)
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first], self.tokens[first] = len(region), self.count(region)
        touched = range(first // 2, last // 2 + 1)
        while touched.start:
            for node in touched:
                self._add_up(node)
            touched = range(touched.start // 2, (touched.stop - 1) // 2 + 1)
        return self.total


def count_edited(docs: DataFrame, edits: str = "edits", vocabulary: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token counts of each document before and after its edits.

    ``edits`` names an array column of structs ``start, end, new``, applied in
    order; places are code points of the text as the earlier edits left it, and
    those beyond it are moved to its end. Returns ``doc_id, n_tokens,
    n_tokens_edited, n_chars, n_chars_encoded`` (characters encoded again). A
    null text is empty, a null ``new`` deletes, and a null array changes nothing.
    ``vocabulary`` is a tokenizer file as in :func:`tickwise.llm.packing.pack_documents`.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = ["doc_id", "n_tokens", "n_tokens_edited", "n_chars", "n_chars_encoded"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        count = lambda part: len(encoder.encode(part))
        for batch in batches:
            rows = []
            for key, content, changes in zip(*(batch.column(c) for c in ("doc_id", "text", "edits"))):
                tree = TokenTree(content.as_py() or "", count)
                before = tree.total
                for change in changes.as_py() or []:
                    if change:
                        start = change["start"] or 0
                        tree.replace(start, change["end"] if change["end"] is not None else start, change["new"] or "")
                rows.append((key.as_py(), before, tree.total, len(tree.text), tree.encoded))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * len(names), names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       F.col(edits).cast("array<struct<start:int,end:int,new:string>>").alias("edits")
                       ).mapInArrow(run, ", ".join(f"{n} long" for n in names))
