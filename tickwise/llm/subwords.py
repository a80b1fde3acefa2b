"""Token ids of whole texts under a word-based BPE vocabulary, remembering the words already seen."""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words of ASCII characters and Latin letters with accents, and their runs that such a vocabulary encodes on their own.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
#: How byte-level vocabularies spell the accented letters.
_SPELLED = str.maketrans({c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
                          for c in map(chr, range(0xDF, 0x100))})
#: Text that can't be cut at white space: special tokens, and characters that only str.split takes for white space.
_WHOLE = re.compile(r"<\||[\x1c-\x1f]")
_REMEMBERED = 600_000
_LONGEST = 64


class WordEncoder(dict):
    """Maps a white-space-free word to its ids as little-endian 32-bit integers.

    Made for vocabularies that drop white space and lower their text, where the
    ids of a text are those of its words in a row. The memory is cleared when it
    is full, so a long-running task stays small.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        if not _LATIN.fullmatch(word):
            ids = self._ids(word)
        elif (parts := _PIECES.findall(word.lower())) != [word]:
            ids = b"".join(map(self.__getitem__, parts))
        elif word.isalpha():
            spelled = word if word.isascii() else word.translate(_SPELLED)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        else:
            ids = self._ids(word)
        if len(word) <= _LONGEST:
            self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, as the tokenizer gives them without added special tokens."""
        if not text:
            return np.empty(0, "<u4")
        if _WHOLE.search(text):
            return np.frombuffer(self._ids(text), "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a vocabulary file, shared by the tasks that run in it."""
    return WordEncoder(path)
