"""Each corpus operator against a plain answer, on texts with nulls, copies and extremes."""

from __future__ import annotations

import random
import re
import textwrap
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcart.llm import (
    benchmark_overlap,
    line_rules,
    quality_model,
    secret_scan,
    simhash_groups,
    token_store,
    url_lists,
)

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_long_lines_of_prose_need_no_mark_at_their_end(spark):
    # Made-up prose: sentences of 20 words with capitals inside, one comma each.
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    words = [rng.choice(names) for _ in range(400)]
    words = [w.capitalize() if n % 20 == 0 or n % 7 == 0 else w + "." * (n % 20 == 19) + "," * (n % 20 == 9) for n, w in enumerate(words)]
    one_line = " ".join(words)
    menu = "Home News Shop About Help Contact Imprint Careers Press Partners"
    kept = [
        textwrap.fill(one_line, 72),
        textwrap.fill(one_line, 80).replace("\n", "\r\n"),
        one_line + " and more",
        " ".join(w.strip(".").lower() for w in words[:60]),  # one sentence with commas
    ]
    texts = [*kept, f"{menu}\n\n{one_line}", f"{menu}\n{one_line}", one_line + "\n\n" + ", ".join(names[:20])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(line_rules.judge_documents(df).select("row.doc_id", "quality.*"))
    for n, text in enumerate(kept):
        assert found[n]["kept"] and found[n]["text"] == text
    assert found[4]["text"] == "\n" + one_line and found[5]["text"] == one_line
    assert found[6]["text"] == one_line + "\n"


def test_prose_may_mention_a_boilerplate_phrase_but_footers_go(spark):
    article = "The users of the old library had to log in twice before they could read a single page of it. " * 4
    footer = "Read our privacy policy. All rights reserved."
    [row] = line_rules.judge_documents(spark.createDataFrame([(f"{article}\n{footer}",)], "text string"), max_repeat_percent=100).collect()
    assert row["quality"]["kept"] and row["quality"]["text"] == article


def test_urls_paths_and_words_are_no_secrets(spark):
    """The addresses are made up."""
    rows = [
        "see https://en.example.org/wiki/2019_FIFA_Womens_World_Cup_Final now",
        "at /Item/123e4567-e89b-12d3-a456-426614174000/Part ok",
        "a-long-And-Hyphenated-Name-of-2020-Things/and/More",
    ]
    found = secret_scan.find_secrets(spark.createDataFrame([(t,) for t in rows], "text string"))
    assert all(r["secrets"] == [] for r in found.collect())


def test_an_inline_image_is_scanned_in_linear_time(spark):
    """A made-up image: long enough that a quadratic scan would not end."""
    image = "".join(random.Random(1).choices("ABCXYZabcdefghijklmnxyz0123456789+/QRSTUVW", k=150_000))
    [row] = secret_scan.find_secrets(spark.createDataFrame([("data:image/png;base64," + image,)], "text string")).collect()
    [span] = row["secrets"]
    assert span["end"] - span["start"] > 149_900


def test_evenly_mixed_runs_are_secrets_and_identifiers_are_not(spark):
    # Made-up keys.
    texts = ["key Zx8Qm2Lp9Vt4Rk7Wn3Yb6Hc1 end", "id 123e4567-e89b-12d3-a456-426614174000 end", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzA1 end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(df).select("row.doc_id", "secrets").collect()}
    assert [tuple(s) for s in found[0]] == [(4, "entropy", 28)]
    assert found[1] == [] and found[2] == []


def test_keys_of_every_alphabet_are_found_also_behind_signs(spark):
    # Made-up keys: lower case with digits, base32, and hexadecimal in capitals.
    keys = ["k3v9x2mq7tz4w8np5rj6hy1sg0ub", "MZXW6YTBOI4QK3TPN5ZGK2LUPF7A", "9233A8F01C7D5E6B4A2F8C03D19E"]
    around = ["{}", "id={}", "/files/{}/x", "ID-{}", "name_{}"]
    texts = [(n, f"see {a.format(key)} end", key) for n, (a, key) in enumerate((a, key) for a in around for key in keys)]
    # A base64 key keeps the signs inside it.
    texts.append((len(texts), "see Zx8Qm2Lp9/t4Rk7Wn3Yb+Hc1 end", "Zx8Qm2Lp9/t4Rk7Wn3Yb+Hc1"))
    df = spark.createDataFrame(texts, "doc_id long, text string, key string")
    found = secret_scan.find_secrets(df).select("row.*", "secrets", secret_scan.mask_secrets(F.col("row.text"), F.col("secrets")).alias("masked"))
    for r in found.collect():
        assert [s["kind"] for s in r["secrets"]] == ["entropy"], r
        assert r["key"][4:-4] not in r["masked"], r


def test_test_items_that_share_an_id_are_each_reported(spark):
    texts = ["the first of two long questions about rivers", "another long question, this time about mountains"]
    docs = spark.createDataFrame([(1, " and ".join(texts)), (2, texts[1]), (2, texts[1]), (None, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (8, texts[1])], "item_id long, text string")
    found = Counter(tuple(r) for r in benchmark_overlap.find_leaks(docs, items).collect())
    assert found == {(1, 7, 0): 2, (1, 8, 0): 1, (2, 7, 0): 2, (2, 8, 0): 2, (None, 7, 0): 1}


def test_index_search_finds_all_links_in_a_crowded_group():
    rng = np.random.default_rng(1)
    prints = np.unique(np.concatenate([c ^ np.uint64(1) << rng.integers(0, 64, 300, np.uint64) for c in rng.integers(0, 1 << 63, 3).astype(np.uint64)]))
    rank = prints.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    prints = prints[np.argsort(rank)]
    label = simhash_groups.near_links(prints, np.zeros(len(prints), int), 4)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    reach = np.linalg.matrix_power(near.astype(float), 4) > 0
    assert (label == reach.argmax(1)).all()


def test_number_code_holds_every_length():
    numbers = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], "<u4")
    for n in range(len(numbers) + 1):
        assert token_store.decode_numbers(*token_store.encode_numbers(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Q: Who wrote Faust? A: Goethe", "who wrote fausts", "Who wrote Faustus", "他问：中国的首都\n是哪里？北京。", "ถามว่าเมืองหลวงของไทยคืออะไรครับ", "Who wrote Fausd"]
    items = ["Who wrote Faust?", "中国的首都是哪里", "เมืองหลวงของไทยคืออะไร", "?!", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_overlap.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (3, 1, 0), (4, 2, 0)]


def prose_of_nothing() -> str:
    return "these words stand nowhere else in the documents of the test"


def test_edit_distance_is_that_of_the_plain_table():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab c", k=rng.randint(low, 70))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for n, a in enumerate(item):
            new = [n + 1]
            for m, b in enumerate(text):
                new.append(min(row[m] + (a != b), row[m + 1] + 1, new[m] + 1))
            row = new
        assert benchmark_overlap.edit_distance_within(item, text) == min(row)


def test_isotonic_never_falls():
    assert quality_model.isotonic(np.array([0.0, 1, 0, 1]), np.ones(4)).tolist() == [0, 0.5, 0.5, 1]


def test_urls_are_blocked_only_while_their_host_is_listed(spark):
    captures = spark.createDataFrame(
        [(1, "http://a.bad.example/x", "2024-01-05"), (2, "https://u@BAD.example:8080", "2024-02-01"), (3, "http://bad.example", "2024-03-09"), (4, "nothing", "2024-01-05"), (5, None, None), (6, "http://notbad.example", "2024-01-05")],
        "host long, url string, day string",
    ).withColumn("fetched_at", F.to_timestamp("day"))
    entries = spark.createDataFrame(
        [("bad.example", "2024-01-05", True), ("bad.example", "2024-02-01", False), ("Bad.example.", "2024-03-01", True), ("a.bad.example", "2024-01-01", True), (None, "2024-01-01", True)],
        "host string, day string, listed boolean",
    )
    found = {r["id"]: r["listed_host"] for r in url_lists.judge_captures(captures, entries).selectExpr("row.host AS id", "listed_host").collect()}
    assert found == {1: "a.bad.example", 2: None, 3: "bad.example", 4: None, 5: None, 6: None}
    assert url_lists.judge_captures(captures.where("false"), entries).count() == 0
