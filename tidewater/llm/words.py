"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow string columns.

A word is a maximal run of bytes that a 256-entry table marks as word bytes. Both
separator sets used here are ASCII, so bytes and characters of UTF-8 text agree.
Texts are hashed in pieces of bounded size cut between words, which keeps memory
flat for a very long text as well as for many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32

#: Bytes of words between blanks: all but space and the controls tab to carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False

#: Bytes of alphanumeric words: ASCII letters and digits, and every non-ASCII byte.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

_random = np.random.default_rng(20_240_229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)[_ASCII_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("_POWERS", _BASE), ("_INVERSES", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _POWERS[:n], _INVERSES[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common integer hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return data, at.astype(np.int64) - int(at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``max_bytes`` of text each."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _pieces(data: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end between words, or at the end of the data."""
    start, n = 0, len(data)
    while start < n:
        end = start + PIECE_BYTES
        while end < n:
            gaps = np.flatnonzero(~table[data[end:end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += 4096
        end = min(end, n)
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                table: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every row, A-Z read as a-z.

    Returns the hashes, the byte at which each word starts, and for each row the
    index of its first word (one more entry at the end).
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    hashes, places = [], []
    for lo, hi in _pieces(data, table):
        part = data[lo:hi]
        inside = table[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[lo + 1:hi]
        last[:-1] &= ~inside[1:] | edge[lo + 1:hi]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[part] * power[:-1], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64)))
        places.append(begin + lo)
    h = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    at = np.concatenate(places) if places else np.zeros(0, np.int64)
    return h, at, np.searchsorted(at, offsets)


def beginnings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int,
               table: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hash the first ``length`` bytes of each word, A-Z read as a-z, and tell which words have as many.

    ``starts`` has the byte at which each word starts, ``stops`` the one at which its row ends.
    """
    hashes, whole = np.zeros(len(starts), dtype=np.uint64), starts + length <= stops
    for i, power in enumerate(_powers(length)[0]):
        part = data[np.minimum(starts + i, len(data) - 1)]
        whole &= table[part]
        hashes += _BYTE_CODES[part] * power
    return mix(hashes + np.uint64(length)), whole


def grams(hashes: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a row, and the first run of each row."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = mix(out + hashes[i:i + n] * np.uint64(2 * i + 1))
    counts = np.maximum(np.diff(rows) - k + 1, 0)
    if n:
        keep = np.ones(n, dtype=bool)
        for back in range(1, k):
            cut = rows[1:-1] - back
            keep[cut[(cut >= 0) & (cut < n)]] = False
        out = out[keep]
    return out, np.concatenate([[0], np.cumsum(counts)])
