"""Packing whole texts into windows of equal length, related texts together.

Rows are dealt into shards of bounded size. Each shard has its own inverted index from
token ids to texts, with BM25 weights. A text fills windows by itself as far as it goes; what
is left open takes the unused texts of the shard that score highest for all its tokens. A
neighbour that doesn't fit is cut, and its rest opens the next window. All windows of a
shard are full; what remains in the end goes into shorter sequences, whose lengths are
falling powers of two, so that nothing is padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.byte_coder import byte_coder
from tidewater.llm.words import slices

#: Text that goes into one shard, and what a shorter text counts there.
SHARD_BYTES = 16 << 20
LEAST_BYTES = 1024
#: A token is common if more than one in so many texts holds it.
COMMON_SHARE = 32
#: Windows of a large shard that are filled side by side, and full windows for each of them.
SIDE_BY_SIDE = 64
WINDOWS_EACH = 64
#: Usual settings of BM25: how soon repetitions stop counting, and how much length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75


class TokenIndex:
    """Inverted lists of the texts of a shard, given as their ids one after another.

    Tokens that many texts hold have a row of weights over all texts instead of a list.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        owner = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
        both, count = np.unique(owner << 32 | ids, return_counts=True)
        text, self.token = both >> 32, both & 0xFFFFFFFF
        held = np.bincount(self.token)
        rare = np.log1p((len(sizes) - held + 0.5) / (held + 0.5))
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * sizes / sizes.mean()
        weight = rare[self.token] * count * (SATURATION + 1) / (count + SATURATION * length[text])
        self.own = np.searchsorted(text, np.arange(len(sizes) + 1))
        by_token = np.argsort(self.token, kind="stable")
        self.listed = np.arange(len(sizes))
        self._list(text[by_token], self.token[by_token], weight[by_token].astype(np.float32), len(held))

    def _list(self, places: np.ndarray, tokens: np.ndarray, weights: np.ndarray, n_tokens: int) -> None:
        """Build the lists from entries in the order of their tokens; places count in ``listed``."""
        self.places, self.tokens, self.weights = places, tokens, weights
        self.held = np.bincount(tokens, minlength=n_tokens)
        self.begins = np.cumsum(self.held) - self.held
        common = np.flatnonzero(self.held * COMMON_SHARE > len(self.listed))
        self.row = np.full(n_tokens, -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(self.listed)), np.float32)
        row = self.row[tokens]
        self.rows[row[row >= 0], places[row >= 0]] = weights[row >= 0]

    def _drop_used(self, unused: np.ndarray) -> None:
        """Take texts that are used up out of the lists."""
        kept = unused[self.listed]
        entries = kept[self.places]
        self.listed = self.listed[kept]
        self._list((np.cumsum(kept) - 1)[self.places[entries]], self.tokens[entries], self.weights[entries], len(self.held))

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """For each of ``texts`` a row with the summed weights of the tokens that it shares with each listed text."""
        begins, n = self.own[texts], self.own[texts + 1] - self.own[texts]
        tokens, asking = self.token[_ranges(begins, n)], np.repeat(np.arange(len(texts)), n)
        row = self.row[tokens]
        common = np.zeros((len(texts), len(self.rows)), np.float32)
        common[asking[row >= 0], row[row >= 0]] = 1
        tokens, asking = tokens[row < 0], asking[row < 0]
        entries = _ranges(self.begins[tokens], self.held[tokens])
        cells = np.repeat(asking * len(self.listed), self.held[tokens]) + self.places[entries]
        listed = np.bincount(cells, self.weights[entries], len(texts) * len(self.listed))
        return common @ self.rows + listed.reshape(len(texts), -1).astype(np.float32)

    def neighbours(self, texts: list[int], unused: np.ndarray) -> Iterator[Iterator[int]]:
        """For each of ``texts`` all unused ones that share a token with it, best first.

        What is used for one text is no longer offered to the next.
        """
        if np.count_nonzero(unused[self.listed]) < 0.8 * len(self.listed):
            self._drop_used(unused)
        for scores in self.scores(np.array(texts)):
            yield self._best_first(np.where(unused[self.listed], scores, 0))

    def _best_first(self, scores: np.ndarray) -> Iterator[int]:
        n = 16
        while scores.any():
            best = np.argpartition(-scores, n)[:n] if n < len(scores) else np.arange(len(scores))
            best = best[np.argsort(-scores[best], kind="stable")]
            yield from self.listed[best[scores[best] > 0]].tolist()
            scores[best] = 0
            n *= 4


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def sequence_lengths(total: int, window: int) -> list[int]:
    """Lengths of the sequences that ``total`` tokens fill: whole windows, then powers of two."""
    rest = total % window
    return [window] * (total // window) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def fill_windows(ids: np.ndarray, sizes: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (text, start in it, length, sequence, offset there) that hold each token once.

    Several windows are filled side by side, so that their neighbours are looked up together.
    """
    index, unused = TokenIndex(ids, sizes), np.ones(len(sizes), bool)
    side_by_side = min(SIDE_BY_SIDE, int(sizes.sum()) // (window * WINDOWS_EACH) + 1)
    parts, room, last = [[] for _ in range(side_by_side)], [window] * side_by_side, [0] * side_by_side
    pieces, sequence, seed = [], 0, 0

    def place(text: int, i: int) -> bool:
        """Put a whole text into window ``i`` and, as far as needed, the next ones. Returns whether one is full."""
        nonlocal sequence
        unused[text], last[i] = False, text
        start, size, full = 0, int(sizes[text]), False
        while start < size:
            length = min(size - start, room[i])
            parts[i].append((text, start, length))
            start, room[i] = start + length, room[i] - length
            if not room[i]:
                pieces.extend(_in_sequences(parts[i], [window], sequence))
                parts[i], room[i], sequence, full = [], window, sequence + 1, True
        return full

    while True:
        for i in range(side_by_side):
            while not parts[i] and seed < len(sizes):
                if unused[seed]:
                    place(seed, i)
                seed += 1
        if not unused.any():
            break
        asking = [i for i in range(side_by_side) if parts[i]]
        for i, found in zip(asking, index.neighbours([last[i] for i in asking], unused)):
            for near in found:
                if place(near, i):
                    break
    rest = [x for own in parts for x in own]
    return pieces + _in_sequences(rest, sequence_lengths(sum(x[2] for x in rest), window), sequence)


def _in_sequences(parts: list[tuple[int, int, int]], lengths: list[int], sequence: int) -> list[tuple[int, int, int, int, int]]:
    """Cut parts of texts (text, start, length) into sequences of ``lengths``, numbered from ``sequence``."""
    pieces, offset, lengths = [], 0, iter(lengths)
    size = next(lengths, 0)
    for text, start, length in parts:
        while length:
            own = min(length, size - offset)
            pieces.append((text, start, own, sequence, offset))
            start, length, offset = start + own, length - own, offset + own
            if offset == size:
                size, offset, sequence = next(lengths, 0), 0, sequence + 1
    return pieces


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    coder, end = byte_coder(tokenizer), np.array([end_id], np.uint32)
    rows, docs, ids = [], [], []
    for batch in slices(batches, "text"):
        rows += batch.column("row").to_pylist()
        docs += batch.column("doc_id").to_pylist()
        for text in batch.column("text"):
            ids += [coder.encode(text.as_py() or ""), end]
    if not rows:
        return
    order = np.argsort(rows)  # the order of arrival may change from run to run
    sizes = np.array([len(x) + 1 for x in ids[::2]], np.int64)[order]
    ids = np.concatenate([x for i in order for x in ids[2 * i:2 * i + 2]])
    before = np.cumsum(sizes) - sizes
    pieces = fill_windows(ids, sizes, window)
    for lo in range(0, len(pieces), 5000):
        text, start, length, sequence, offset = map(np.array, zip(*pieces[lo:lo + 5000]))
        begin = before[text] + start
        yield pa.record_batch([
            pa.array([docs[i] for i in order[text]], pa.int64()), pa.array(start), pa.array(length),
            pa.array([ids[a:b].tobytes() for a, b in zip(begin, begin + length)], pa.binary()),
            pa.array(sizes[text]), pa.array(sequence), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence", "offset"])


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), each text closed by ``end_id``, packed into windows.

    Returns a row per piece: doc_id, start (ids of its text before it), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens (ids of the whole text), sequence_id
    and offset (the piece's place there). A null or empty text has only its end. Repeated rows
    are texts of their own, and rows without a doc_id are packed too. An empty table gives no
    pieces. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    size = texts.agg(F.sum(F.greatest(F.octet_length("text"), F.lit(LEAST_BYTES)))).first()[0] or 0
    pieces = texts.repartition(max(1, math.ceil(size / SHARD_BYTES)), "row").mapInArrow(
        lambda batches: _pack(batches, tokenizer, end_id, window),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence long, offset long")
    shard = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", (shard + F.col("sequence")).alias("sequence_id"), "offset")
