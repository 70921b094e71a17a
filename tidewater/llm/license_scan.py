"""Licence phrases and notices in whole texts, found by votes on diagonals.

All runs of two words of every text, as hashes, join the positions of the same runs in
the templates. A run at word p of a text and at word q of a template votes for the
diagonal p - q. Where a phrase stands word for word, one diagonal holds a vote of every
run it has. A changed notice leaves its votes on neighbouring diagonals, since inserted
or missing words shift the rest; those are merged and must cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import ALNUM, grams, slices, text_bytes, word_hashes

RUN_WORDS = 2
#: Runs of a template, each of which has a bit in a whole number.
MOST_RUNS = 63
#: Words by which the parts of a changed notice may be shifted or lie apart.
SLACK = 4
#: Share of a notice's runs that must be found.
COVER = 0.75


@dataclass(frozen=True)
class Template:
    """Words to look for; an exact one must stand word for word.

    Of the others most words must be found, and all of ``needs``, a part of ``text`` that tells
    the notice from similar ones, such as its version.
    """

    label: str
    text: str
    exact: bool = False
    needs: str = ""


def _word_runs(text: str) -> list[int]:
    hashes, _, at = word_hashes(*text_bytes(pa.array([text])), ALNUM)
    return grams(hashes, at, RUN_WORDS)[0].view(np.int64).tolist()


def _positions(spark: SparkSession, templates: list[Template]) -> DataFrame:
    rows = []
    for number, x in enumerate(templates):
        runs, needed = _word_runs(x.text), _word_runs(x.needs)
        if len(runs) > MOST_RUNS:
            raise ValueError(f"a template has at most {MOST_RUNS + RUN_WORDS - 1} words: {x!r}")
        if not runs or (x.needs and not needed) or not set(needed) <= set(runs):
            raise ValueError(f"a template needs {RUN_WORDS} words, and so does what must be found of it: {x!r}")
        rows += [(run, number, place, len(runs), x.label, x.exact, sum(1 << runs.index(y) for y in set(needed)))
                 for place, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, template_place int, runs int, label string, exact boolean, "
                                       "needed long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, _, at = word_hashes(*text_bytes(batch.column("text")), ALNUM)
        runs, first = grams(hashes, at, RUN_WORDS)
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(runs.view(np.int64)))
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), lists],
                              ["doc_id", "n_words", "runs"])


def find_spans(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """Verified spans of the templates in ``docs`` (doc_id, text).

    Returns row, doc_id, n_words, label, exact, first_word, last_word and cover; ``row``
    tells repeated rows apart. Every text has a row at least: words outside of templates
    and spans that fail the test share rows without label and cover. The templates are a setting of the caller and travel to
    every task.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = (texts.mapInArrow(_runs, "doc_id long, n_words long, runs array<long>")
            .withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", "n_words", F.posexplode_outer("runs").alias("place", "run")))
    votes = (runs.join(F.broadcast(_positions(docs.sparkSession, templates)), "run", "left")
             .groupBy("row", "doc_id", "n_words", "template", "runs", "label", "exact", "needed",
                      (F.col("place") - F.col("template_place")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, template_place)")).alias("votes"), F.min("place").alias("first_word"),
                  (F.max("place") + RUN_WORDS - 1).alias("last_word")))
    order = Window.partitionBy("row", "template").orderBy("first_word", "diagonal")
    apart = ((F.col("first_word") - F.lag("last_word").over(order) > SLACK)
             | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SLACK) | F.col("exact"))
    merged = (votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("row", "doc_id", "n_words", "template", "runs", "label", "exact", "needed", "span")
              .agg(F.bit_or("votes").alias("found"), F.min("first_word").alias("first_word"),
                   F.max("last_word").alias("last_word")))
    # One bit per place of the template: a place counts once, however often its words stand there.
    cover = F.bit_count("found") / F.col("runs")
    enough = F.when(F.col("exact"), cover == 1).otherwise(
        (cover >= COVER) & (F.col("needed").bitwiseAND(F.col("found")) == F.col("needed")))
    return merged.select("row", "doc_id", "n_words", F.when(enough, F.col("label")).alias("label"), "exact",
                         "first_word", "last_word", F.when(enough, cover).alias("cover"))


def scan_licenses(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the licence phrases and notices that its whole text holds.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, A-Z read
    as a-z. Returns doc_id, n_words, n_base, first_word and last_word (number, smallest
    and largest start of exact phrases; starts count from 0, null without any),
    base_labels and labels (of exact phrases, and of all; distinct, sorted, joined by
    commas) and score (largest share of a template that was found, else 0). A null or
    empty text has no words and no labels. Other columns are ignored.
    """
    base = F.col("exact") & F.col("label").isNotNull()
    names = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    return find_spans(docs, templates).groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        names(F.when(base, F.col("label"))).alias("base_labels"), names(F.col("label")).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row")
