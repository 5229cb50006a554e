"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging.llm import (exact_search, html_text, licenses, mixing, packing, permutation_index, quality_rules, secrets, simhash,
                                token_counts, warc)
from retail_staging.llm.common import table
from retail_staging.session import new_workspace


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, text statistics and whether it passes the base rule and the learned quality rules."""
    judged = quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the smallest doc_id among its near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return permutation_index.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it is longer than a training sequence."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets found in it."""
    return secrets.secret_scan(table(spark, folder, "documents"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: every use of a document, its pass over the source and its place."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, packing.count_tokens(tokenizer_file("word_bpe_49k.json")))
    return mixed.select("row.doc_id", "row.source", "pass", "place")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def find_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, license phrases and statements."""
    return licenses.license_scan(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and return what its records say."""
    path = new_workspace(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(table(spark, folder, "pages"))


def best_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings with the largest inner product for every hundredth one, found exactly."""
    vectors = table(spark, folder, "embeddings")
    return exact_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
