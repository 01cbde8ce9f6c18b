"""Lines that documents share, turns that conversations share, and the manifest of a dataset,
each against a plain Python version. All texts are made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickcart.llm import common_lines
from clickcart.llm.common_lines import LineIndex, drop_common_lines
from clickcart.llm.conversation_trie import conversation_tree
from clickcart.llm.merkle_manifest import folded_root, merkle_proofs, proof_hash, record_hash

SPACES = " \t\n\x0b\f\r"
LOWER = {n: n + 32 for n in range(65, 91)}


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(3)
    lines = ["Home | News", " home | news\t", "Ähre", "ähre", "", "  ", " ", "x" * 9000, *map(str, range(40))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for n in range(80)]
    long = "\n".join(str(n % 997) for n in range(30_000))
    return [*rows, (5, rows[5][1]), (5, "home | news"), (None, None), (None, rows[6][1]), (None, rows[6][1]), (81, "\n\n"), (82, long)]


def test_runs_are_compacted_and_leave_out_known_lines(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "_ALWAYS_ADDED", 5)
    index = LineIndex(spark, 3, fanout=2)
    for n in range(5):
        index.add(spark.createDataFrame([(f"every\nsome {n // 2}\nonly {n}",)] * 3 + [("often",)] * 6, "text string"))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    counts = sorted(r.docs for r in index.common().collect())
    index.close()
    # "every" and each "some" stop at their first batch; "often" is too frequent to be left out.
    assert counts == [3] * 9 + [30]


def parents(nodes):
    """The root of a tree and the hashes beside each leaf's way up."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, n in zip(beside, place, strict=True):
            way.append("".join(nodes[n // 8 * 8 : n]) + "".join(nodes[n + 1 : n // 8 * 8 + 8]))
        nodes = [sha(*nodes[n : n + 8]) for n in range(0, len(nodes), 8)]
        place = [n // 8 for n in place]
    return nodes[0], beside


def test_every_proof_leads_to_the_root(spark):
    sizes = {None: 3, "de": 1, "en": 1300, "fr": 520, "x": 8, "y": 9, "z": 64, "ä": 65, "ñ": 2, "Z": 2}
    rows = [(n if n % 50 else None, lang, f"{lang} {n // 2}") for lang, size in sizes.items() for n in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, 0, "t") for r in rows], "doc_id int, lang string, text string, size int, tree string")
    leaves = table.withColumn("leaf", record_hash(F.col("doc_id"), F.col("text")))
    found = merkle_proofs(leaves, "lang", "doc_id")
    got = found.select("row.doc_id", "row.lang", "row.leaf", "subroot", "root", proof_hash(F.col("proof")), folded_root(F.col("row.leaf"), F.col("proof"))).collect()

    def leaf(doc_id, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])

    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        ordered = sorted((d is not None, d or 0, leaf(d, t)) for d, g, t in rows if g == lang)
        trees[lang] = ([d if known else None for known, d, _ in ordered], [h for *_, h in ordered])
    tops = {lang: parents(hashes) for lang, (_, hashes) in trees.items()}
    root, upper = parents([subroot for subroot, _ in tops.values()])
    want = [
        (d, lang, h, tops[lang][0], root, sha(*own, *above), root)
        for (lang, (ids, hashes)), above in zip(trees.items(), upper, strict=True)
        for d, h, own in zip(ids, hashes, tops[lang][1], strict=True)
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_a_single_row_is_its_own_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, None, "aa")], "doc_id int, lang string, leaf string")
    [row] = merkle_proofs(one, "lang", "doc_id").collect()
    assert (row.subroot, row.root, row.proof) == ("aa", "aa", [])
    assert merkle_proofs(one.limit(0), "lang", "doc_id").collect() == []


def shared_beginnings(turns, ids):
    told = {c: [] for c in ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            told.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple((role, text) for _, _, role, text in sorted(path)) for c, path in sorted(told.items())}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, path in told.items():
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(who) - 1) * words
    return [
        (who[0], len(n), members[n[:-1]][0] if n else None, len(who), children[n], leaves[n], saved[n], sha(",".join(map(str, ends[n]))))
        for n, who in members.items()
    ]


def test_conversation_tree_equals_a_plain_one(spark):
    """Made-up chats: random ones with common beginnings, copies, and some of many turns."""
    rng = random.Random(2)
    texts = ["hello  there", "hi", "", None, " \t", "one two three\nfour", "é è x"]
    turns = []
    for conv_id in range(90):
        size = rng.choice([0, 1, 2, 3, 7, 8, 9, 16, 17])
        turns += [(conv_id * 40_000, n or None, rng.choice(["user", None]) if n < 2 else "user", rng.choice(texts[: 2 + n])) for n in range(size)]
    page = [(n, "user", "a b") for n in range(150)]
    for conv_id, size in ((-7, 150), (1, 150), (2, 140), (3, 8), (4, 8)):
        turns += [(conv_id, *t) for t in page[:size]]
    turns += [(5, 1, "user", "x"), (5, 1, "user", "x"), (None, 1, "user", "lost")]
    ids = [-7, 5, 9, 10, *range(0, 400_000, 40_000)]
    rows = spark.createDataFrame([(*t, "k", 1) for t in turns], "conv_id long, turn int, role string, text string, block string, words int")
    got = conversation_tree(rows, spark.createDataFrame([(i,) for i in [*ids, None, 9]], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(shared_beginnings(turns, ids), key=str)


def test_no_conversations_have_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
