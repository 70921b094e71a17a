"""Exact token ids of whole texts from a tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import functools
import os
from array import array

#: How byte-level tokenizers write bytes: printable ones as themselves, the others from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in _PRINTED)}

#: Distinct words that a coder learns before it forgets those not used since as many were learned.
REMEMBERED = 300_000


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers, equal to the tokenizer's own.

    Suits tokenizers that drop blanks and never form a token across one: a text's ids
    are then its words' ids in order, so a word's ids can be kept and used again. The
    constructor tries this on samples and raises ValueError for another kind. Where
    the tokenizer lower-cases and splits off trailing marks, words that differ only in
    these share the work. As a dictionary it maps each word met so far to its ids.
    """

    MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        words, marks = ["over", "extraordinarily", "q", "über", "œuvres", "niño", "čeština"], self._whole(".,")
        if self._whole(" Over  q\nOver") != self._whole("Over") + self._whole("q") + self._whole("Over"):
            raise ValueError(f"{path} forms tokens across blanks")
        self.folds = all(self._whole(x.title() + ".,") == self._plain(x) + marks for x in words)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str) -> bytes:
        """Ids of a word of lower-case Latin letters, which needs no normalising or splitting."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTES)
        return array("I", [x.id for x in self.model.tokenize(word)]).tobytes()

    def _learn(self, word: str) -> bytes:
        if not self.folds:
            return self._whole(word)
        stem = word.rstrip(self.MARKS)
        if not stem.isalpha() or max(stem) > "\u024f" or "\u0130" in stem:
            return self._whole(word)  # no letters of the Latin blocks alone, or one with an odd small form
        plain = stem.lower()
        if plain == word:
            return self._plain(word)
        return self[plain] + self[word[len(stem):]] if len(stem) < len(word) else self[plain]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._learn(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text; the empty text has none."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_coder(path: str) -> WordCoder:
    """The coder of this Python process, kept between tasks."""
    return WordCoder(path)
