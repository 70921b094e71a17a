"""Encoding and decoding whole texts, with chunks shared between documents encoded once.

Texts are cut where a rolling hash of the last eight bytes takes a set value, so equal
passages fall into equal chunks wherever they stand. Each task keeps the ids of the
chunks it has met. A cut may part a word; the join is repaired by encoding again the
stretch from the last blank before the cut to the first after it, over as many chunks
as it takes to reach one. Beyond a blank the tokenizer's output can't change, so the
result agrees exactly with the encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.token_coder import WordCoder, word_coder
from tidewater.llm.words import PIECE_BYTES, slices, text_bytes

#: Bytes between cuts, on average: two to this power.
CHUNK_BITS = 10
#: Bytes of chunks that a task remembers before it starts afresh.
REMEMBERED_BYTES = 24 << 20


def cut_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of cuts in the bytes of several texts, never within a character.

    A place depends on the eight bytes before it alone, all of the same text.
    """
    found = []
    for lo in range(0, len(data) - 7, PIECE_BYTES):
        part = np.ascontiguousarray(data[lo:lo + PIECE_BYTES + 7])
        last = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.flatnonzero(last >> np.uint64(64 - CHUNK_BITS) == 0) + lo + 8)
    cuts = np.concatenate(found) if found else np.zeros(0, np.int64)
    cuts = cuts[cuts < len(data)]
    own = offsets[np.searchsorted(offsets, cuts, side="right") - 1]
    return cuts[(cuts - own >= 8) & (data[cuts] & 0xC0 != 0x80)]


class ChunkCoder:
    """Encodes texts from remembered chunks; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, words: WordCoder):
        self.words = words
        self.kept: dict[bytes, bytes] = {}
        self.size = 0

    def _chunk(self, body: bytes) -> bytes:
        ids = self.kept.get(body)
        if ids is None:
            ids = self.words.encode(body.decode())
            self.size += len(body) + len(ids)
            if self.size > REMEMBERED_BYTES:
                self.kept.clear()
                self.size = len(body) + len(ids)
            self.kept[body] = ids
        return ids

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a string column; null reads as the empty text."""
        data, offsets = text_bytes(column)
        cuts = cut_places(data, offsets)
        bounds = np.searchsorted(cuts, offsets)
        blob = data.tobytes().replace(b"\n", b" ")
        for row in range(len(column)):
            at = [int(offsets[row]), *cuts[bounds[row]:bounds[row + 1]].tolist(), int(offsets[row + 1])]
            parts, join = [], []
            for lo, hi in zip(at[:-1], at[1:]):
                first = blob.find(b" ", lo, hi)
                if first < 0:
                    join.append(blob[lo:hi])
                    continue
                last = blob.rfind(b" ", lo, hi)
                join.append(blob[lo:first])
                parts.append(self.words.encode(b"".join(join).decode()))
                parts.append(self._chunk(blob[first:last]))
                join = [blob[last:hi]]
            parts.append(self.words.encode(b"".join(join).decode()))
            yield b"".join(parts)


def decoder(words: WordCoder):
    """A function from ids to text, equal to the tokenizer's decode with special tokens kept."""
    tokenizer = words.tokenizer
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
    table = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return lambda ids: " ".join(map(table.__getitem__, ids))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with n_tokens and ids (binary, little-endian unsigned 32-bit integers) of each whole text.

    A null or empty text has no ids. All rows and columns stay, repeated rows too;
    columns that are named n_tokens or ids are replaced.
    """
    docs = docs.drop("n_tokens", "ids")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCoder(word_coder(tokenizer))
        for batch in slices(batches, "text"):
            ids = list(coder.encode(batch.column("text")))
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.record_batch([*batch.columns, sizes, pa.array(ids, pa.binary())], [*names, "n_tokens", "ids"])

    schema = docs.schema.add("n_tokens", "long").add("ids", "binary")
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text that its ids stand for in place of the ids, as column decoded."""
    kept = [x for x in encoded.columns if x not in ("ids", "decoded")]
    source = encoded.select(*kept, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(word_coder(tokenizer))
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in part.column("ids")]
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "decoded"])

    return source.mapInArrow(run, source.drop("ids").schema.add("decoded", "string"))
