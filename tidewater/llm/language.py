"""Language of whole texts from averaged embeddings of hashed letter trigrams.

A text's vector is the mean of its trigrams' embeddings, and a linear softmax turns it
into chances, which one temperature calibrates on texts kept out of the fit. As the
mean and the softmax's input are linear, each trigram's part in every language's score
is worked out once, and a text is scored by summing table rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import PIECE_BYTES, slices, text_bytes

GRAM_BITS = 15
DIMENSIONS = 16
#: Texts that a model is fitted on at most, those of the smallest hashed doc_id.
FIT_ROWS = 6_000
#: Share of rightly told texts that calibrated rejection may refuse.
REFUSED = 0.001
UNKNOWN = "und"

#: Bytes as trigrams see them: letters without case, and one blank for all other ASCII.
_SEEN = np.full(256, 32, dtype=np.uint32)
_SEEN[97:123] = _SEEN[65:91] = np.arange(97, 123)
_SEEN[128:] = np.arange(128, 256)


def gram_pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigram buckets of several texts and the text each belongs to, in pieces of bounded size."""
    for lo in range(0, len(data) - 2, PIECE_BYTES):
        seen = _SEEN[data[lo:lo + PIECE_BYTES + 2]]
        code = seen[:-2] << 16 | seen[1:-1] << 8 | seen[2:]
        row = np.searchsorted(offsets, np.arange(lo, lo + len(code)), side="right") - 1
        inside = offsets[row + 1] >= np.arange(lo + 3, lo + 3 + len(code))
        yield (code[inside] * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS), row[inside]


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script; null doesn't."""
    return np.array([any(map(str.isalpha, x.as_py() or "")) for x in texts], dtype=bool)


@dataclass
class LanguageModel:
    """Languages, each trigram bucket's part in their scores, and the least score that is accepted."""

    languages: list[str]
    parts: np.ndarray
    bias: np.ndarray
    floor: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        total, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for bucket, row in gram_pieces(data, offsets):
            if len(row):
                first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                total[row[first]] += np.add.reduceat(self.parts[bucket], first, axis=0)
                grams[row[first]] += np.diff(np.append(first, len(row)))
        return softmax(total / np.maximum(grams, 1)[:, None] + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], known: np.ndarray, languages: list[str],
        passes: int = 8, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient descent on (buckets, shares) per text; every fifth text calibrates."""
    random = np.random.default_rng(seed)
    grams = random.normal(0, 0.3, (1 << GRAM_BITS, DIMENSIONS))
    weights, bias = random.normal(0, 0.3, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    held = np.arange(len(rows)) % 5 == 4
    learn = np.flatnonzero(~held)

    def vectors(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        bucket = np.concatenate([rows[i][0] for i in chosen])
        share = np.concatenate([rows[i][1] for i in chosen])
        size = np.array([len(rows[i][0]) for i in chosen])
        mean = np.add.reduceat(grams[bucket] * share[:, None], np.cumsum(size) - size, axis=0)
        return bucket, share, np.repeat(np.arange(len(chosen)), size), mean

    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for batch in np.array_split(random.permutation(learn), max(1, len(learn) // 32)):
            bucket, share, owner, mean = vectors(batch)
            wrong = softmax(mean @ weights + bias)
            wrong[np.arange(len(batch)), known[batch]] -= 1
            back = wrong @ weights.T
            np.subtract.at(grams, bucket, step * 20 * share[:, None] * back[owner])
            weights -= step * mean.T @ wrong / len(batch) * 4
            bias -= step * wrong.mean(axis=0)
    parts, floor, heat = grams @ weights, 0.0, 1.0
    if held.any():
        chosen = np.flatnonzero(held)
        means = [vectors(part)[3] for part in np.array_split(chosen, math.ceil(len(chosen) / 32))]
        scores, right = np.concatenate(means) @ weights + bias, known[chosen]
        loss = {t: -np.log(softmax(scores * t)[np.arange(len(right)), right] + 1e-12).mean()
                for t in (0.25, 0.5, 1.0, 2.0, 4.0)}
        heat = min(loss, key=loss.get)
        chances = softmax(scores * heat)
        sure = chances.max(axis=1)[chances.argmax(axis=1) == right]
        floor = min(0.5, float(np.quantile(sure, REFUSED))) if len(sure) else 0.0
    return LanguageModel(languages, (parts * heat).astype(np.float32), bias * heat, floor)


def train(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit a model on ``docs`` (doc_id, text, lang), at most ``fit_rows`` rows with both text and lang.

    Counts of trigrams, not texts, come to the driver. Without any such row, or if none has
    three bytes of text, the model knows no language.
    """
    chosen = (docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    texts = (docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(chosen), "doc_id")
             .select(F.col("doc_id").cast("long").alias("id"), F.col("lang").cast("string").alias("lang"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(batch.num_rows):
                row = batch.slice(one, 1)
                counts = np.zeros(1 << GRAM_BITS, dtype=np.int64)
                for bucket, _ in gram_pieces(*text_bytes(row.column("text"))):
                    counts += np.bincount(bucket, minlength=len(counts))
                held = np.flatnonzero(counts)
                if len(held):
                    share = (counts[held] / counts.sum()).astype(np.float32)
                    yield pa.record_batch([row.column("id"), row.column("lang"),
                                           pa.array([held.astype(np.uint16).tobytes()], pa.binary()),
                                           pa.array([share.tobytes()], pa.binary())], ["id", "lang", "i", "v"])

    table = texts.mapInArrow(run, "id long, lang string, i binary, v binary").toArrow().sort_by([("id", "ascending"), ("lang", "ascending")])
    if not table.num_rows:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros(0), 0.0)
    languages = sorted(set(table["lang"].to_pylist()))
    rows = [(np.frombuffer(i.as_py(), np.uint16), np.frombuffer(v.as_py(), np.float32))
            for i, v in zip(table["i"], table["v"])]
    return fit(rows, np.array([languages.index(x) for x in table["lang"].to_pylist()]), languages)


def tell_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (calibrated chance that it is right) and accepted.

    A text that is null or has no letter is ``und`` with score 0 and not accepted, and so are
    all if the model knows no language; any other gets its likeliest language, and is
    accepted from the model's least score up.
    All rows and columns stay; columns with the added names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            if not own.languages:
                unknown = [[UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)]
                yield pa.record_batch([*batch.columns, *map(pa.array, unknown)], [*names, "lang_pred", "score", "accepted"])
                continue
            chances, letters = own.chances(texts), has_letter(texts)
            best, score = chances.argmax(axis=1), np.where(letters, chances.max(axis=1), 0.0)
            told = [own.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
            yield pa.record_batch([*batch.columns, pa.array(told, pa.string()), pa.array(score),
                                   pa.array(letters & (score >= own.floor))], [*names, "lang_pred", "score", "accepted"])

    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)
