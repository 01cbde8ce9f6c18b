"""A Merkle tree over a dataset, with a proof for each row.

Rows are leaves of one tree per group, say per language, in the order of their ids; the groups'
roots are the leaves of a last tree. Every ``FANOUT`` consecutive nodes have one parent, the hash
of their hashes in a row, until one node is left.

Each row climbs by itself. In each round of a butterfly exchange, aligned neighbours that differ
in one digit of their places swap the roots of their subtrees, and all of them hash the common
parent. So each knows its whole proof when it reaches the root, and nothing is handed down again.
The first rounds stay within blocks of consecutive rows, which share a partition; from then on
one row stands for a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.llm.shared import shuffle_partitions, stored

FANOUT = 8
#: Rounds within a block.
_BLOCK_ROUNDS = 3
_BLOCK = FANOUT**_BLOCK_ROUNDS
_PROOF = "array<struct<left:string,right:string>>"


def record_hash(*fields: Column) -> Column:
    """SHA-256 of fields as text, each with its length in bytes, so that no two records look alike."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the hashes beside its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof in a row."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _exchange(rows: DataFrame, level: int, *within: str) -> DataFrame:
    """One round: rows (``tree`` of ``size`` leaves, ``place``, ``node``, ``proof``) that hold the
    roots of subtrees of ``FANOUT ** level`` leaves get their parents.

    A partner is the row at the same place of another subtree. The last subtree may have fewer
    rows; these then stand in for the missing ones.
    """
    reach = FANOUT**level
    subtree, above = F.floor(F.col("place") / reach), F.floor(F.col("place") / (reach * FANOUT))
    own, first = F.least(F.lit(reach), F.col("size") - subtree * reach), F.least(F.lit(reach), F.col("size") - above * reach * FANOUT)
    sent = rows.select("*", subtree.alias("subtree"), above.alias("above"), F.explode(F.sequence(F.col("place") % reach, first - 1, own)).alias("partner"))
    group = Window.partitionBy("tree", *within, "above", "partner")
    known = sent.withColumn("nodes", F.sort_array(F.collect_list(F.struct("subtree", "node")).over(group)))
    known = known.where(F.col("partner") == F.col("place") % reach)

    def joined(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda x: x["node"]), "")

    beside = known.withColumn(
        "level",
        F.struct(
            joined(F.filter("nodes", lambda x: x["subtree"] < F.col("subtree"))).alias("left"),
            joined(F.filter("nodes", lambda x: x["subtree"] > F.col("subtree"))).alias("right"),
        ),
    )
    several = F.col("size") > reach  # or else this node is the root already
    node = F.when(several, F.sha2(joined(F.col("nodes")), 256)).otherwise(F.col("node"))
    proof = F.when(several, F.array_append("proof", F.col("level"))).otherwise(F.col("proof"))
    return beside.withColumns({"node": node, "proof": proof}).select(*rows.columns)


def _climb(rows: DataFrame, size: int) -> DataFrame:
    """All rounds for trees of up to ``size`` leaves."""
    level = 0
    while FANOUT**level < size:
        rows, level = _exchange(rows, level), level + 1
    return rows


def merkle_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` as the struct ``row``, with ``subroot`` (the root of its group), ``root`` and
    ``proof``: for each level from the leaf up, the hashes ``left`` and ``right`` of the node.

    ``leaf`` is the hash of a row, as by :func:`record_hash`. Groups stand in the order of their
    names, a missing name first. In a group, rows stand by ``order``, nulls first, and rows equal
    in it by their hashes. Other columns are free. An empty table gives no rows.
    """
    spark = leaves.sparkSession
    named = leaves.select(F.struct("*").alias("row"), F.col(group).alias("name"), F.col(order).alias("order"), F.col(leaf).alias("node"))
    dealt = named.repartitionByRange(shuffle_partitions(spark), "name", "order", "node").sortWithinPartitions("name", "order", "node")
    numbered = stored(dealt.select("row", "name", "node", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("n")), "leaves")

    # From here to the number of leaves before each part: one row per part and group.
    parts = numbered.groupBy("name", "part").agg(F.count("*").alias("held"), F.min("n").alias("first"))
    held, by_name = F.sum("held"), Window.partitionBy("name")
    parts = parts.withColumns(
        {
            "before": held.over(by_name.orderBy("part")) - F.col("held"),
            "size": held.over(by_name),
            "tree": F.dense_rank().over(Window.orderBy("name")) - 1,
        }
    )
    largest, last_tree = parts.agg(F.max("size"), F.max("tree")).first()
    trees = (last_tree or 0) + 1
    ranks = parts.select(F.col("name").alias("of"), F.col("part").alias("in"), "first", "before", "size", "tree")
    placed = numbered.join(ranks, (F.col("part") == F.col("in")) & F.col("name").eqNullSafe(F.col("of")))
    place = F.col("before") + F.col("n") - F.col("first")
    none = F.array().cast(_PROOF).alias("proof")
    rows = placed.select("row", "tree", "size", place.alias("place"), F.floor(place / _BLOCK).alias("block"), "node", none)
    rows = rows.repartition(shuffle_partitions(spark), "tree", "block")
    for level in range(_BLOCK_ROUNDS):
        rows = _exchange(rows, level, "block")

    blocks = rows.where(F.col("place") % _BLOCK == 0).select("tree", F.ceil(F.col("size") / _BLOCK).alias("size"), F.col("block").alias("place"), "node", none)
    blocks = stored(_climb(blocks, -(-(largest or 0) // _BLOCK)), "blocks")
    tops = blocks.where("place = 0").select(F.lit(0).alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("place"), "node", none)
    tops = _climb(tops, trees).select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("top"))
    upper = blocks.join(tops, "tree").select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "root", F.concat("proof", "top").alias("upper"))
    return rows.join(upper, ["tree", "block"]).select("row", "subroot", "root", F.concat("proof", "upper").alias("proof"))
