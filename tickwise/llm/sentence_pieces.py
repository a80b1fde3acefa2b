"""SentencePiece token ids with the place of every piece in the original text.

A text is normalised by replacing, from left to right, the longest prefix that
the model's compiled character map knows. Each normalised byte keeps the place
it came from, so that pieces of the normalised text can be projected back to
byte spans of the original. Merging runs word by word, because no piece of such
vocabularies reaches from one word into the next, and repeated words are
remembered.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"  # the vocabulary's sign for a space
_REMEMBERED, _LONGEST = 300_000, 64  # words kept, and their length at most
_AT_ONCE = 64  # documents whose pieces a task holds at a time
_USER_DEFINED, _BYTE = 4, 6  # types of pieces


class _Forms(dict):
    """A word's normalised bytes, the place in the word of each of them and of the word's end, and its length."""

    def __init__(self, replacements: dict[str, str]):
        super().__init__()
        self.replacements = replacements
        self.longest = max(map(len, replacements), default=0)

    def prefix(self, text: str, at: int) -> tuple[str, str]:
        """The longest known prefix of the text from ``at`` on, or one character, and what replaces it."""
        for end in range(min(at + self.longest, len(text)), at, -1):
            if (form := self.replacements.get(text[at:end])) is not None:
                return text[at:end], form
        return text[at], text[at]

    def __missing__(self, word: str) -> tuple[bytes, bytes, int]:
        parts, places, at, start = [], [], 0, 0
        while at < len(word):
            taken, form = self.prefix(word, at)
            parts.append(form.encode())
            places += [start] * len(parts[-1])
            at, start = at + len(taken), start + len(taken.encode())
        found = b"".join(parts), np.array([*places, start], "<i4").tobytes(), start
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(word) <= _LONGEST:
            self[word] = found
        return found


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with the same model, and tells where pieces lie."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces
                or not proto.trainer_spec.byte_fallback or any(p.type == _USER_DEFINED for p in proto.pieces)):
            raise ValueError("models need byte pieces, signs for spaces before words, and no user-defined symbols")
        self.library = SentencePieceProcessor(model_proto=model)
        self.dummy_prefix, self.single_spaces = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        replacements = (dict(SentencePieceNormalizer(model_proto=model).decompile())
                        if rules.precompiled_charsmap else {})
        self.separator = None if any(" " in key for key in replacements) else " "
        self.forms = _Forms(replacements)
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.sizes = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the original bytes."""
        if not self.forms.replacements:
            plain = text.encode()
            inside = np.frombuffer(plain, np.uint8) & 0xC0 == 0x80  # later bytes of a character lie where it starts
            places = np.maximum.accumulate(np.where(np.append(inside, False), 0, np.arange(len(plain) + 1)))
        else:
            words = text.split(self.separator) if self.separator else [text]
            forms, froms, lengths = zip(*map(self.forms.__getitem__, words))
            plain = b" ".join(forms)
            starts = np.cumsum([0, *lengths[:-1]]) + np.arange(len(words))
            places = np.frombuffer(b"".join(froms), "<i4") + np.repeat(starts, [len(f) + 1 for f in forms])
        first = at = 0
        if self.single_spaces:
            while at < len(text) and (found := self.forms.prefix(text, at))[1] == " ":
                at, first = at + len(found[0]), first + len(found[0].encode())
            spaces = np.frombuffer(plain, np.uint8) == 32
            keep = ~(spaces & np.append(True, spaces[:-1])) if len(spaces) else spaces
            places = np.append(places[:-1][keep], places[-1])
            plain = np.frombuffer(plain, np.uint8)[keep].tobytes()
        if not text:
            return "", places
        if self.dummy_prefix:
            plain, places = b" " + plain, np.append(np.int32(first), places)
        widths = np.where(np.frombuffer(plain, np.uint8) == 32, len(SPACE.encode()), 1)
        normal, places = plain.decode().replace(" ", SPACE), np.repeat(places, np.append(widths, 1))
        if self.single_spaces:
            normal = normal.rstrip(SPACE)
            places = places[:len(normal.encode()) + 1]
        return normal, places

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, and where each piece starts and ends in the text's UTF-8 bytes."""
        normal, places = self.normalise(text)
        ids = self.merger.encode(normal, return_type="numpy")
        ends = np.cumsum(self.sizes[ids])
        return ids.astype(np.int32), places[ends - self.sizes[ids]].astype(np.int32), places[ends].astype(np.int32)


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The process's encoder for a model file, shared by the tasks that run in it."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The pieces of every whole text: ``doc_id, ids, starts, ends``.

    ``ids`` are those of the sentencepiece library without begin and end ids;
    ``starts`` and ``ends`` are byte offsets in the original UTF-8 text. Of a
    character that only byte pieces can spell, the last one holds the whole span.
    A null text is empty, an empty text has no pieces, and invalid bytes count as
    U+FFFD. Repeated rows and null ids are kept, and other columns are ignored.
    ``model`` is a sentencepiece model file that all executors can read.
    """
    model = model or default_model()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in (b.slice(k, _AT_ONCE) for b in batches for k in range(0, b.num_rows, _AT_ONCE)):
            found = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            cuts = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(parts)))
                     for parts in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.make_valid_utf8(F.col(text).cast("string")).alias("text")
                       ).mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decoded_text(ids: Column, model: str | None = None) -> Column:
    """The text that the sentencepiece library decodes from piece ids; null for null."""
    model = model or default_model()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        library = piece_encoder(model).library
        return pa.array([library.decode(row.as_py()) if row.is_valid else None for row in column], pa.string())

    return decode(ids)
