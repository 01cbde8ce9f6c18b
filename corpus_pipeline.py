"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept. Its result is written to the shared
work folder and read back, so that a stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm import benchmark_overlap, line_rules, retrieval_packing, secret_scan, simhash_groups
from clickcart.llm.queries import tokenizer_file
from clickcart.llm.shared import read_table, stored


def _with_text(judged: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` out of the struct ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text)}
    return judged.select(*[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are not prose, and documents that mostly consist of them."""
    judged = line_rules.judge_documents(docs).where("quality.kept")
    return _with_text(judged, docs, F.col("quality.text"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with a number of its own as ``n``.

    A ``doc_id`` may be missing or repeated. The rows are stored, as their numbers could change
    if they were computed again.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("row")), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, if any has one."""
    rows = _numbered(docs)
    groups = simhash_groups.near_duplicate_groups(rows.select(F.col("n").alias("doc_id"), "row.text"))
    ids = rows.select("n", F.col("row.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "n")
    first = groups.select(F.col("doc_id").alias("n"), "component_id").join(ids, "n").groupBy("component_id").agg(F.min(order)["n"].alias("n"))
    return rows.join(first, "n", "left_semi").select("row.*")


def drop_leaked_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    rows = _numbered(docs)
    leaks = benchmark_overlap.find_leaks(rows.select(F.col("n").alias("doc_id"), "row.text"), read_table(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("n")).distinct(), "n", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    found = secret_scan.find_secrets(docs)
    return _with_text(found, docs, secret_scan.mask_secrets(F.col("row.text"), F.col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return retrieval_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_test_items),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
