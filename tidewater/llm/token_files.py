"""Token ids in compressed plane files: written in document order, indexed, read back whole.

Layout of a file: blocks of up to ``BLOCK_IDS`` ids, then an index, then the index's
length and a marker. A block's ids (unsigned 32-bit) are transposed, so that all first
bytes (or all first bits) stand together, then all second ones, and so on; each such
plane is compressed by itself with zstandard. High planes of small ids are almost
constant and shrink to nothing. The index holds, per block, its place, number of ids and
plane lengths, and per document its id and number of ids. One newline follows each part,
because Spark's text writer, which commits whole files only, ends every row with one.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.token_coder import word_coder
from tidewater.session import broadcast_if_small

BLOCK_IDS = 1 << 16
MARKER = b"idplanes"
#: Text that goes into one file, which readers load whole.
BYTES_PER_FILE = 16 << 20


def pack_block(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The compressed planes of a block of unsigned 32-bit ids."""
    import zstandard

    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        planes = np.packbits(table.T, axis=1, bitorder="little")
    else:
        planes = np.ascontiguousarray(table.T)
    press = zstandard.ZstdCompressor(level=3)
    return [press.compress(x.tobytes()) for x in planes]


def unpack_block(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block from its 4 byte planes or 32 bit planes."""
    import zstandard

    press = zstandard.ZstdDecompressor()
    table = np.stack([np.frombuffer(press.decompress(x), np.uint8) for x in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=n, bitorder="little").T, axis=1, bitorder="little")
    else:
        table = np.ascontiguousarray(table.T)
    return table.reshape(-1).view("<u4")


def _index_bytes(blocks: list[list[int]], planes: int, docs: list[int | None], sizes: list[int]) -> bytes:
    import zstandard

    known = np.array([x is not None for x in docs], dtype=np.uint8)
    parts = [np.array(blocks, "<i8"), np.array([x or 0 for x in docs], "<i8"), np.array(sizes, "<i8"), known]
    body = struct.pack("<qqq", len(blocks), planes, len(docs)) + b"".join(x.tobytes() for x in parts)
    packed = zstandard.compress(body)
    return packed + struct.pack("<q", len(packed)) + MARKER


def read_index(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks (place, number of ids, plane lengths), document ids, their numbers of ids, and which ids are known."""
    import zstandard

    if content[-9:] != MARKER + b"\n":
        raise ValueError("not a token file, or cut short")
    length = struct.unpack("<q", content[-17:-9])[0]
    body = zstandard.decompress(content[-17 - length:-17])
    n, planes, docs = struct.unpack("<qqq", body[:24])
    numbers = np.frombuffer(body, "<i8", n * (2 + planes) + 2 * docs, 24)
    blocks, rest = numbers[:n * (2 + planes)].reshape(n, 2 + planes), numbers[n * (2 + planes):]
    return blocks, rest[:docs], rest[docs:], np.frombuffer(body, np.uint8, docs, len(body) - docs).astype(bool)


def _file_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int | None,
               bits: bool) -> Iterator[pa.RecordBatch]:
    coder = word_coder(tokenizer)
    end = b"" if end_id is None else struct.pack("<I", end_id)
    blocks, docs, sizes = [], [], []
    waiting, place, planes = bytearray(), 0, 32 if bits else 4

    def row(data: bytes) -> pa.RecordBatch:
        return pa.record_batch([pa.array([data], pa.binary())], ["part"])

    def flush(size: int) -> pa.RecordBatch:
        nonlocal place
        packed = pack_block(np.frombuffer(bytes(waiting[:4 * size]), "<u4"), bits)
        del waiting[:4 * size]
        blocks.append([place, size, *map(len, packed)])
        data = b"".join(packed)
        place += len(data) + 1
        return row(data)

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = coder.encode(text.as_py() or "") + end
            docs.append(doc)
            sizes.append(len(ids) // 4)
            waiting += ids
            while len(waiting) >= 4 * BLOCK_IDS:
                yield flush(BLOCK_IDS)
    if docs:
        if waiting:
            yield flush(len(waiting) // 4)
        yield row(_index_bytes(blocks, planes, docs, sizes))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
                      bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) whole and write the ids to ``folder``, ascending by doc_id.

    ``end_id`` is appended to every document; a null or empty text has only that.
    Documents without an id come first. ``bits`` picks bit planes over byte planes.
    Every row is written, so a repeated doc_id has several entries. Other columns are
    ignored; an empty table leaves a folder without token files.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (texts.repartitionByRange(max(1, math.ceil(size / BYTES_PER_FILE)), "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _file_rows(batches, tokenizer, end_id, bits), "part binary")
     .select(F.col("part").cast("string").alias("value"))
     .write.text(folder))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = content.as_py()
            if not data:
                continue
            blocks, docs, sizes, known = read_index(data)
            ids = []
            for place, n, *lengths in blocks.tolist():
                at = place + np.concatenate([[0], np.cumsum(lengths)])
                ids.append(unpack_block([data[a:b] for a, b in zip(at[:-1], at[1:])], n))
            stream = np.concatenate(ids).tobytes() if ids else b""
            before = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            for lo in range(0, len(docs), 1000):
                hi = min(lo + 1000, len(docs))
                cut = before[lo:hi + 1].tolist()
                yield pa.record_batch([
                    pa.array([path] * (hi - lo), pa.string()),
                    pa.array(docs[lo:hi], pa.int64(), mask=~known[lo:hi]),
                    pa.array(before[lo:hi]),
                    pa.array(sizes[lo:hi], pa.int64()),
                    pa.array([stream[4 * a:4 * b] for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
                ], ["file", "doc_id", "before", "n_tokens", "ids"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = content.as_py()
            if data:
                _, docs, sizes, known = read_index(data)
                first = int(docs[0]) if known[0] else None
                yield pa.record_batch([pa.array([path], pa.string()), pa.array([first], pa.int64()),
                                       pa.array([int(sizes.sum())], pa.int64())], ["file", "first", "n"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the token files in ``folder``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it in ascending order, over all
    files; ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (files.mapInArrow(_totals, "file string, first long, n long")
               .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    return (files.mapInArrow(_documents, "file string, doc_id long, before long, n_tokens long, ids binary")
            .join(broadcast_if_small(offsets), "file")
            .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"))
