"""Graded text quality by ordinal regression on hashed text.

One weight per feature gives every text a score, and rising thresholds part the scores into
grades: the chance of more than grade k is the logistic function of the score less threshold
k. From these follow the expected grade and the chance of at least the wanted grade, by
which texts are selected.
Features are the distinct words of a text, the beginnings that they share, and by their
share of the text its runs of marks and its immediate repetitions, so they see whole texts
of any length. Rare forms of one word count together through their common beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import ALNUM, NOT_BLANK, beginnings, slices, text_bytes, word_hashes

FEATURE_BITS = 20
#: Labelled texts that a model is fitted on at most, those of the smallest hashed doc_id.
FIT_ROWS = 12_000
#: Rated texts that must have a feature for it to get a weight, in any number of texts.
LEAST_TEXTS = 3
#: Bytes of a word's beginning.
BEGINNING = 6
#: Scale of the features that tell most.
MOST_SCALE = 6
_MARKS = NOT_BLANK & ~ALNUM
_REPEATS = 0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text; a text without words or marks has none."""
    data, offsets = text_bytes(texts)
    words, starts, at = word_hashes(data, offsets, ALNUM)
    marks, _, marks_at = word_hashes(data, offsets, _MARKS)
    stems, long = beginnings(data, starts, np.repeat(offsets[1:], np.diff(at)), BEGINNING, ALNUM)
    words, marks, stems = (x >> np.uint64(64 - FEATURE_BITS) for x in (words, marks, stems))
    for row in range(len(texts)):
        here = slice(at[row], at[row + 1])
        own, signs = words[here], marks[marks_at[row]:marks_at[row + 1]]
        if not len(own) + len(signs):
            yield np.zeros(0, np.uint32), np.zeros(0, np.float32)
            continue
        found, first = np.unique(own, return_index=True)
        shared, forms = np.unique(stems[here][first][long[here][first]], return_counts=True)
        kinds, counts = np.unique(signs, return_counts=True)
        repeated = np.count_nonzero(own[1:] == own[:-1])
        share = 4 * np.append(counts, repeated) / (len(own) + len(signs))
        yield (np.concatenate([found, shared, kinds, [_REPEATS]]).astype(np.uint32),
               np.concatenate([np.ones(len(found)), np.log2(1 + forms), share]).astype(np.float32))


@dataclass
class OrdinalModel:
    """A weight for each feature, and the thresholds between grades in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Per text, given by its features, the chances of exceeding each grade but the highest."""
        return tails(np.array([self.weights[i] @ v for i, v in found]), self.thresholds)


def tails(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chances of exceeding each grade, a row per score."""
    return 1 / (1 + np.exp(-np.clip(scores[:, None] - thresholds, -60, 60)))


def _evidence(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, grade_count: int) -> np.ndarray:
    """A scale for each feature by how well it tells grades apart, 0 for rare ones.

    Of the texts that have a grade or more, a feature's are compared with the common share
    that has no more; the grade that tells most counts. Features scaled by it learn fast
    where they tell texts apart, and hardly where they only recall single texts.
    """
    held = np.zeros((grade_count, 1 << FEATURE_BITS), np.float32)
    for (i, _), grade in zip(rows, grades):
        held[grade, i] += 1
    apart = np.zeros(1 << FEATURE_BITS, np.float32)
    for k in range(grade_count - 1):
        reached = held[k:].sum(axis=0)
        share = np.count_nonzero(grades == k) / max(1, np.count_nonzero(grades >= k))
        apart = np.maximum(apart, (held[k] - reached * share) ** 2 / (reached * share * (1 - share) + 1))
    scale = np.minimum(apart / 16, MOST_SCALE)
    scale[(held.sum(axis=0) < LEAST_TEXTS) | (scale < 0.01)] = 0
    scale[_REPEATS] = max(scale[_REPEATS], 1)  # every text has it, only its value differs
    return scale


def untaught(grade_count: int) -> OrdinalModel:
    """A model that has nothing against any text: each has the highest grade."""
    return OrdinalModel(np.zeros(1 << FEATURE_BITS, np.float32), np.full(grade_count - 1, -60.0))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, grade_count: int,
        steps: int = 4000, penalty: float = 2e-5, rate: float = 0.1, seed: int = 7) -> OrdinalModel:
    """Fit weights and thresholds to the grades by stochastic gradients with per-weight step sizes."""
    scale = _evidence(rows, grades, grade_count)
    used = scale > 0
    column, scale = (np.cumsum(used) - 1).astype(np.int32), scale.astype(np.float32)
    rows = [(column[i[used[i]]], (v * scale[i])[used[i]]) for i, v in rows]
    weights = np.zeros(np.count_nonzero(used))
    seen = np.full_like(weights, 1e-2)
    above = np.array([np.mean(grades > k) for k in range(grade_count - 1)]).clip(0.01, 0.99)
    thresholds = np.log((1 - above) / above)
    random = np.random.default_rng(seed)
    for _ in range(steps):
        batch = random.integers(0, len(rows), 64)
        index = np.concatenate([rows[i][0] for i in batch])
        value = np.concatenate([rows[i][1] for i in batch])
        owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
        score = np.bincount(owner, weights[index] * value, minlength=len(batch))
        chance = np.pad(tails(score, thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        row, grade = np.arange(len(batch)), grades[batch]
        low, high = chance[row, grade], chance[row, grade + 1]
        # How the likelihood of the given grade rises with the score, and with the thresholds around it.
        pull = 1 - low - high
        own = np.maximum(low - high, 1e-6)
        push = np.zeros((len(batch), grade_count + 1))
        push[row, grade] -= low * (1 - low) / own
        push[row, grade + 1] += high * (1 - high) / own
        grad = np.bincount(index, pull[owner] * value, minlength=len(weights)) / len(batch) - penalty * weights
        seen += grad**2
        weights += rate * grad / np.sqrt(seen)
        thresholds = np.maximum.accumulate(thresholds + rate * push[:, 1:-1].mean(axis=0).clip(-1, 1))
    whole = np.zeros(1 << FEATURE_BITS, np.float32)
    whole[used] = weights * scale[used]
    return OrdinalModel(whole, thresholds)


def train(docs: DataFrame, grades: DataFrame, grade_count: int, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit a model on ``docs`` (doc_id, text) rated by ``grades`` (doc_id, grade from 0).

    At most ``fit_rows`` rated texts are used, chosen by the hash of their doc_id. Their
    features, not their texts, come to the driver. Rows with a null or unknown grade
    don't count; without any rated text the model keeps every text that has words.
    """
    rated = (grades.where(F.col("grade").between(0, grade_count - 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("grade").cast("long").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rated), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = list(features(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), batch.column("grade"),
                                   pa.array([i.tobytes() for i, _ in found], pa.binary()),
                                   pa.array([v.tobytes() for _, v in found], pa.binary())], ["id", "grade", "i", "v"])

    table = (texts.select(F.col("doc_id").cast("long").alias("doc_id"), "grade", "text")
             .mapInArrow(run, "id long, grade long, i binary, v binary").toArrow().sort_by("id"))
    rows = [(np.frombuffer(i.as_py(), np.uint32), np.frombuffer(v.as_py(), np.float32))
            for i, v in zip(table["i"], table["v"])]
    if not rows:
        return untaught(grade_count)
    return fit(rows, table["grade"].to_numpy(), grade_count)


def grade_texts(docs: DataFrame, model: OrdinalModel, wanted: int, chance: float = 0.7) -> DataFrame:
    """``docs`` with expected_grade, tail (chance of grade ``wanted`` or more) and keep (tail >= chance).

    A text without words, empty or null, has no evidence of quality: grade 0, tail 0,
    not kept. All rows and columns stay; columns with the added names are replaced.
    """
    docs = docs.drop("expected_grade", "tail", "keep")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches, "text"):
            found = list(features(batch.column("text")))
            empty = np.array([not len(i) for i, _ in found])
            chances = np.where(empty[:, None], 0.0, own.tail(found))
            tail = chances[:, wanted - 1]
            yield pa.record_batch([*batch.columns, pa.array(chances.sum(axis=1)), pa.array(tail),
                                   pa.array(tail >= chance)], [*names, "expected_grade", "tail", "keep"])

    schema = docs.schema.add("expected_grade", "double").add("tail", "double").add("keep", "boolean")
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)
