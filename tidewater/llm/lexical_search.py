"""Ranked lexical search over whole texts by scanning them, without an index of the documents.

All terms of a group of items form one Aho-Corasick automaton, which travels to every
task. Texts are written with one blank around each term and the automaton's patterns
have the same blanks, so a match is a whole term. One pass over the texts counts in how
many documents each term stands; a second one counts each document's terms again and adds
up its score for the items that a matched term maps to. A task keeps only the best few
documents of each item.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import ALNUM, slices, text_bytes

#: Bytes of item texts whose terms travel to all tasks at a time.
ITEM_BYTES = 8 << 20
#: Scores of documents for items that a task works out at once.
SCORES_AT_ONCE = 1 << 20

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of terms as they are, A-Z as a-z; all others as blanks.
_SPACED = np.where(ALNUM, np.arange(256), 32).astype(np.uint8)
_SPACED[65:91] += 32
_LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})


class TermAutomaton:
    """Finds the terms of items in texts; as a pickled object it holds the patterns and their items."""

    def __init__(self, items: list[str]):
        terms: dict[str, list[int]] = {}
        for i, text in enumerate(items):
            for term in set(_TERM.findall(text.translate(_LOWER))):
                terms.setdefault(term, []).append(i)
        self.terms = [x.encode().decode("latin-1") for x in terms]
        sizes = [len(x) for x in terms.values()]
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.items = np.array([i for x in terms.values() for i in x], dtype=np.int64)
        self.item_count = len(items)

    def build(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        if self.terms:
            found.make_automaton()
        return found

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
        """Batches with each text's number of terms and its matches, as numbers of the automaton's terms."""
        automaton = self.build()
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            spaced, matches, counts = _SPACED[data], [], np.zeros(batch.num_rows, np.int64)
            for row, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = spaced[lo:hi]
                inside = own != 32
                counts[row] = np.count_nonzero(inside[1:] & ~inside[:-1]) + (hi > lo and bool(inside[0]))
                text = f" {own.tobytes().decode('latin-1')} "
                found = [i for _, i in automaton.iter(text)] if self.terms else []
                matches.append(np.array(found, dtype=np.int64))
            yield batch, counts, matches


def _frequencies(batches: Iterator[pa.RecordBatch], terms: TermAutomaton) -> Iterator[pa.RecordBatch]:
    """Documents per term of one task; -1 stands for all documents that have terms, -2 for all their terms."""
    held, docs, total = np.zeros(len(terms.terms), np.int64), 0, 0
    for _, counts, matches in terms.scan(batches):
        for found in matches:
            held[np.unique(found)] += 1
        docs += np.count_nonzero(counts)
        total += int(counts.sum())
    some = np.flatnonzero(held)
    yield pa.record_batch([pa.array(np.concatenate([[-1, -2], some])), pa.array(np.concatenate([[docs, total], held[some]]))],
                          ["term", "n"])


def term_weight(docs: int, held: int) -> int:
    """Weight of a term that ``held`` of ``docs`` documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * held + 1)))


class _Best:
    """The best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.zeros(items, np.int64)
        self.held: list[list[tuple[int, int]]] = [[] for _ in range(items)]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer documents (rows) with their scores for all items (columns)."""
        rows, items = np.nonzero((scores >= self.least) & (scores > 0))
        order = np.argsort(items, kind="stable")
        rows, items = rows[order], items[order]
        cuts = np.flatnonzero(np.diff(items)) + 1
        for own in np.split(rows, cuts) if len(rows) else []:
            item = int(items[0])
            items = items[len(own):]
            values = scores[own, item]
            top = np.lexsort((ids[own], -values))[:self.k]
            merged = self.held[item] + list(zip((-values[top]).tolist(), ids[own][top].tolist()))
            self.held[item] = sorted(merged)[:self.k]
            if len(self.held[item]) == self.k:
                self.least[item] = -self.held[item][-1][0]


def _rank(batches: Iterator[pa.RecordBatch], terms: TermAutomaton, weights: np.ndarray, docs: int, total: int,
          k: int) -> Iterator[pa.RecordBatch]:
    best, width = _Best(terms.item_count, k), terms.item_count
    size = np.diff(terms.first)
    at_once = max(1, SCORES_AT_ONCE // max(1, width))
    for batch, counts, matches in terms.scan(batches):
        ids = batch.column("doc_id")
        known = np.flatnonzero(np.array(ids.is_valid()) & (counts > 0))
        ids = ids.fill_null(0).to_numpy()
        for lo in range(0, len(known), at_once):
            own = known[lo:lo + at_once]
            keys, values = [], []
            for place, row in enumerate(own.tolist()):
                found, tf = np.unique(matches[row], return_counts=True)
                norm = 8 * (10 + 90 * int(counts[row]) * docs // total)
                parts = weights[found] * (1_000_000_000 * tf // (1000 * tf + norm))
                times = size[found]
                ends = np.cumsum(times)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(terms.first[found] - ends + times, times)
                keys.append(terms.items[at] + place * width)
                values.append(np.repeat(parts, times))
            # Scores stay far below 2**53, up to where doubles hold whole numbers exactly.
            scores = np.bincount(np.concatenate(keys), np.concatenate(values), minlength=len(own) * width)
            best.add(scores.astype(np.int64).reshape(len(own), width), ids[own])
    rows = [(item, doc, -score) for item, held in enumerate(best.held) for score, doc in held]
    if rows:
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], ["item", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all non-ASCII characters, A-Z read as
    a-z. A term that fewer documents hold weighs more, and its repetitions in a document
    count less and less, sooner in long documents. Returns item_id, rank (from 1), doc_id and
    score, a whole number above 0; ties go to the smaller doc_id. Null and empty texts have no
    terms. Documents without an id count in all statistics but are not returned; repeated rows
    are separate documents. Items with equal ids, null included, are one item with the terms
    of all. Other columns are ignored. Items travel to the tasks in groups of about
    ``ITEM_BYTES`` of text, each of which passes over the documents twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = items.where("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    groups = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    found = None
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).groupBy("item_id").agg(
            F.array_join(F.collect_list("text"), " ").alias("text")).collect()
        terms = TermAutomaton([x["text"] for x in own])
        sent = spark.sparkContext.broadcast(terms)
        counted = dict(texts.mapInArrow(lambda b, sent=sent: _frequencies(b, sent.value), "term long, n long")
                       .groupBy("term").agg(F.sum("n")).collect())
        total, n = counted.get(-2, 0), counted.get(-1, 0)
        weights = np.array([term_weight(n, counted.get(i, 0)) for i in range(len(terms.terms))], dtype=np.int64)
        ranked = texts.mapInArrow(lambda b, sent=sent, weights=weights, n=n, total=total:
                                  _rank(b, sent.value, weights, n, total, k), "item long, doc_id long, score long")
        names = spark.createDataFrame([(i, x["item_id"]) for i, x in enumerate(own)],
                                      "item long, item_id " + items.schema["item_id"].dataType.simpleString())
        part = ranked.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
