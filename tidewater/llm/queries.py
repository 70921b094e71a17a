"""Queries over folders of Parquet tables: each applies one operator with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (chunk_reuse, language, lexical_search, license_scan, mixing, packing, pivot_index, quality,
                           token_files, url_templates, vector_topk)
from tidewater.llm.license_scan import Template
from tidewater.llm.shared import new_folder
from tidewater.llm.token_coder import tokenizer_path
from tidewater.llm.url_templates import Rule

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Tokenizer of packed windows, and the id that closes each text there.
PACKED_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 0
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

#: Grades of the quality model: junk, readable but toxic, clean.
GRADES = 3
CLEAN = 2

LICENSES = [
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
    Template("apache-2.0", "licensed under the apache license version 2 0", needs="version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", needs="by nc 4 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", needs="license version 3"),
    Template("mit", "released under the mit license", needs="mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
]

URL_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
             Rule("org/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, size and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path(TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to weights by source; return what the mix takes of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of cosine 0.95 or more and name each group by its smallest id."""
    return pivot_index.near_copies(table(spark, folder, "embeddings"))


def graded_with(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` graded by a model fitted on those that ``labels`` (doc_id, quality, toxic) rates."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    model = quality.train(docs, labels.select("doc_id", grade.alias("grade")), GRADES)
    return quality.grade_texts(docs, model, CLEAN)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and chance of being clean for all documents, and which of them to keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return graded_with(docs, table(spark, folder, "labels")).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode their ids again, and return the sizes and digests of both."""
    path = tokenizer_path(TOKENIZER)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ids = chunk_reuse.encode_texts(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return chunk_reuse.decode_ids(ids, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them by the checksum of doc_id."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.tell_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return license_scan.scan_licenses(table(spark, folder, "documents"), LICENSES)


def best_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings of highest inner product for every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_topk.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all page addresses by rules and templates.

    The number that ends a page's path is the id of the document it shows, whose label
    (poor quality or toxic) says whether the page is bad.
    """
    pages = table(spark, folder, "pages").select("page_id", "url").withColumn(
        "doc_id", F.expr("try_cast(regexp_extract(url, '://[^/]*/[^?#]*?([0-9]+)[^0-9?#]*([?#]|$)', 1) as bigint)"))
    bad = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    labels = table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(bad)
    return url_templates.judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def passage_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark passage best, to find where passages leaked into the corpus."""
    return lexical_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training windows of 1,024 tokens; return each piece's place, size and checksum."""
    pieces = packing.pack_texts(table(spark, folder, "documents"), tokenizer_path(PACKED_TOKENIZER), PACKED_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
