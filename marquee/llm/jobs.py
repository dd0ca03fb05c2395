"""Corpus jobs: each applies one operator to a whole table, ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    exact_dedup,
    fill_middle,
    filter_audit,
    fingerprints,
    languages,
    licences,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    secret_scan,
    tokens,
    warc,
)
from marquee.storage import cut, new_output_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A stable fold number of each document, for splits into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives, reads every record back and reports its payload."""
    pages = _table(spark, tables_dir, "pages")
    folder = new_output_dir(spark, "archives")
    index = cut(warc.write_archives(pages, folder), "archive-index")
    return warc.payload_report(warc.read_records(index, folder))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes the sources of all documents to their target weights and reports the words taken."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents")).drop("set_key")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = languages.train_languages(docs.where(~held_out))
    return languages.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document and an edited copy, whose last third is the next document's start."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = tokens.read_ranks(os.path.join(folder, tokens.RANKS_FILE))
    return tokens.token_digests(_table(spark, tables_dir, "documents"), ranks)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the held-out third's labels."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    weights = quality.train_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    digests = cut(exact_dedup.text_digests(_table(spark, tables_dir, "documents")), "text-digests")
    groups = exact_dedup.exact_duplicates(digests, exact_dedup.middle_id(digests))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that every document names or quotes, if any."""
    return licences.licence_report(_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has too."""
    kept = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-middle examples of all documents, cut between lines, and a digest of each text restored from its example."""
    examples = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents"), seed=7)
    return fill_middle.restore_texts(examples).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from all documents, at each step of every order."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(docs, labels)
