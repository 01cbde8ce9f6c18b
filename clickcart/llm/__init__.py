"""Preparation of text corpora for training language models: cleaning, deduplication,
decontamination, secret scans, quality scores, tokenisation and packing, as Spark jobs."""
