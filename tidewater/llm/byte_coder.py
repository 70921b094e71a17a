"""Exact ids of whole texts from a byte-level tokenizer file, by the faster of two public tokenizer libraries."""

from __future__ import annotations

import functools
import json
import os

import numpy as np

from tidewater.llm.token_coder import _BYTES

#: How byte-level tokenizers part a text into pieces that no token reaches over.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteCoder:
    """Ids of texts as unsigned 32-bit integers, equal to those of the tokenizers library.

    The file's vocabulary must be in the order of its merges, as usual for this kind; the
    constructor tries this on samples and raises ValueError for another one.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
        written = {chr(char): byte for byte, char in _BYTES.items()}
        ranks = {bytes(written.get(c, ord(c) & 255) for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        for text in ("Over the\nhill, œuvres's  end. ", " a 12b  \n c extraordinarily", "über--x <y>\t z 東京"):
            if self.encode(text).tolist() != self._slow(text).tolist():
                raise ValueError(f"{path} isn't a byte-level tokenizer with its vocabulary in merge order")

    def _slow(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the empty text has none."""
        try:
            return np.asarray(self.fast.encode_to_numpy(text, allowed_special=set(self.special)), dtype=np.uint32)
        except ValueError:  # a run of over a million blanks
            return self._slow(text)


@functools.lru_cache(maxsize=1)
def byte_coder(path: str) -> ByteCoder:
    """The coder of this Python process, kept between tasks."""
    return ByteCoder(path)
