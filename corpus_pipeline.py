"""A pipeline from raw documents to token ids: judged, told apart, mixed and encoded.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns a DataFrame. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import chunk_reuse, language, mixing, shingle_join
from tidewater.llm.queries import SOURCE_WEIGHTS, TOKENIZER, graded_with, table
from tidewater.llm.shared import own_columns, saved
from tidewater.llm.token_coder import tokenizer_path


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are likely to be clean, as the labelled ones teach.

    Without labels all documents with words stay. Null texts and texts without words go;
    repeated rows are judged alike.
    """
    labels = table(spark, sf_dir, "labels")
    return own_columns(docs, ("expected_grade", "tail", "keep"), lambda own: graded_with(own, labels).where("keep"))


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told with enough certainty.

    Where no document with text names its language there is nothing to learn from, and all
    that have a letter stay. Texts without a letter, null ones too, always go.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return own_columns(docs, ("lang_pred", "score", "accepted"),
                       lambda own: language.tell_languages(own, model).where("accepted"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones (five-word shingles, similarity 0.8 or more).

    Repeated rows are copies of one another. Null texts and texts without words are in no group and stay.
    """
    return shingle_join.keep_one(docs, words=5, percent=80)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights; those without words go."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, source, n_tokens and ids (little-endian unsigned 32-bit).

    Every row stays; null and empty texts have no ids.
    """
    encoded = chunk_reuse.encode_texts(docs, tokenizer_path(TOKENIZER))
    return encoded.select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("quality", quality_stage),
    ("language", language_stage),
    ("near_duplicates", near_duplicate_stage),
    ("mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each one's result written before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
