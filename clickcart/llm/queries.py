"""The corpus operators with their usual parameters, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickcart.llm import (
    benchmark_overlap,
    common_lines,
    line_rules,
    quality_model,
    repeated_passages,
    retrieval_packing,
    secret_scan,
    simhash_groups,
    token_counts,
    token_store,
)
from clickcart.llm.shared import read_table
from clickcart.sources.store import work_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default that in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store, read it back and describe each document."""
    path = f"{work_dir(spark)}/token-store-{uuid.uuid4().hex}"
    token_store.write_token_store(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, path)
    return token_store.read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 20 words that stand earlier in the corpus."""
    kept = repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = simhash_groups.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether line-first cleaning keeps it."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = line_rules.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *[F.col(f"quality.{n}") for n in names])


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each kind."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(secret_scan.listed(F.filter("secrets", lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, each with similar documents."""
    docs = read_table(spark, folder, "documents")
    pieces = retrieval_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document under a unigram model of a public vocabulary."""
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ranks = [n for n in range(model.vocab_size()) if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))]
    return token_counts.count_tokens(read_table(spark, folder, "documents"), [model.id_to_piece(n) for n in ranks])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is of good quality. Labels of every third id are held out."""
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_quality(read_table(spark, folder, "documents"), labels, part != 1, part == 2)
    return scored.select("doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of edits between the two."""
    return benchmark_overlap.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten documents or more share."""
    kept = common_lines.drop_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
