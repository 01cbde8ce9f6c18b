"""The corpus pipeline: every stage's decisions take effect on what the one before kept."""

from __future__ import annotations

import os
import uuid

import corpus_pipeline
from clickcart.llm.shared import read_table
from clickcart.sources.store import work_dir


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.schema.names, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_rows_that_share_or_lack_an_id_are_judged_one_by_one(spark):
    # Made-up texts.
    copied, lone, other = ("".join(f"{w}{n} " for n in range(60)) for w in ("copy", "lone", "other"))
    item = "which of these rivers is the longest in the whole of Europe"
    rows = [(1, copied), (1, copied), (None, copied), (None, lone), (None, lone), (1, other), (None, f"{item} {other[::-1]}"), (2, f"{item} {lone[::-1]}"), (2, lone[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept if r["text"] in (copied, lone, other)) == [(copied, 1), (lone, None), (other, 1)]

    folder = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.drop_leaked_test_items(spark, docs, folder).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if item not in r["text"])
    assert len(kept) == len(rows) - 2
