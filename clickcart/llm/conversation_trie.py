"""The tree of all beginnings that conversations share, to train on each shared turn once.

A conversation is a path of turn ids. ``ROLLUP`` over a block of positional turn columns counts
the conversations of every prefix in one aggregation. Longer conversations go on in further
blocks of the same columns, under the hash of all turns before the block, so their length is free
and all blocks are rolled up at once.

Sums over subtrees need no walk through the tree. Each node is owned by its smallest
conversation, which then owns all its nodes further down as well. So a subtree's sum is that of
everything its conversations own, which a second ``ROLLUP`` adds up, less what the node's owner
owns above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcart.llm.line_rules import SPACES
from clickcart.llm.shared import hash_pair, join_uneven, shuffle_partitions, stored

#: Turns in a block of columns.
WIDTH = 8
_TURNS = [f"turn_{n}" for n in range(1, WIDTH + 1)]
_KEY, _ABOVE = ["high", "low"], ["above_high", "above_low"]
_ROLLUP = f"GROUP BY block, {', '.join(_ABOVE)}, ROLLUP ({', '.join(_TURNS)})"


def count_words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{SPACES}]+")))


def _key(above: list[Column], turns: list[Column]) -> Column:
    """The key of the node that ``turns`` of a block lead to; missing turns don't count."""
    high, low = hash_pair(*above, *[t["id"] for t in turns])
    return F.struct(high.alias("high"), low.alias("low"))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of turns, with the key ``above`` the block, and in a
    conversation's last block the key of its ``end``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("id"), count_words(text).alias("words"))
    no_turn = F.lit(None).cast("struct<turn:long,id:long,words:int>").alias("turn")
    rows = turns.select("conv_id", turn.alias("turn")).unionAll(conversations.select("conv_id", no_turn)).where("conv_id IS NOT NULL")
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("path"))
    paths = paths.withColumn("blocks", F.greatest(F.ceil(F.size("path") / WIDTH), F.lit(1)).cast("int"))

    def members(block: Column) -> list[Column]:
        return [F.get("path", block * WIDTH + n) for n in range(WIDTH)]

    top = F.struct(F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"))
    keys = F.aggregate(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        F.array(top),
        lambda done, n: F.array_append(done, _key([F.get(done, n)["high"], F.get(done, n)["low"]], members(n))),
    )
    keyed = paths.withColumn("end", F.when(F.size("path") == 0, F.array(top, top)).otherwise(keys))
    blocks = keyed.select("*", F.posexplode(F.slice("end", F.lit(1), F.col("blocks"))).alias("block", "above"))
    kept = [F.when(m.isNotNull(), F.struct(m["id"].alias("id"), m["words"].alias("words"))) for m in members(F.col("block"))]
    return blocks.select(
        "conv_id",
        "block",
        F.when(F.col("block") == F.col("blocks") - 1, F.get("end", F.col("blocks"))).alias("end"),
        F.col("above.high").alias("above_high"),
        F.col("above.low").alias("above_low"),
        *[turn.alias(name) for turn, name in zip(kept, _TURNS, strict=True)],
    )


def _nodes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """Every prefix in ``blocks`` with its key, ``depth``, the key above it, the number of words
    of its last turn and SQL aggregates over its conversations."""
    sums = blocks.sparkSession.sql(
        f"SELECT block, {', '.join(_ABOVE + _TURNS)}, {WIDTH} - BIT_COUNT(GROUPING_ID()) AS kept, {aggregates} FROM {{blocks}} {_ROLLUP}",
        blocks=blocks,
    )
    turns, above, kept = [F.col(t) for t in _TURNS], [F.col(a) for a in _ABOVE], F.col("kept")
    last = F.get(F.array(*turns), kept.cast("int") - 1)
    # Shorter conversations have no turn at some places, and blocks repeat the node above them.
    real = sums.where(F.when(kept == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    own_key = F.when(kept == 0, F.struct(*[a.alias(k) for a, k in zip(above, _KEY, strict=True)])).otherwise(_key(above, turns))
    shorter = [F.struct(F.when(kept > n + 1, t["id"]).alias("id")) for n, t in enumerate(turns)]
    above_key = F.when(kept > 1, _key(above, shorter)).when(kept == 1, F.struct(*[a.alias(k) for a, k in zip(above, _KEY, strict=True)]))
    named = [c.strip().rsplit(" ", 1)[1] for c in aggregates.split(",")]
    return real.select(
        own_key["high"].alias("high"),
        own_key["low"].alias("low"),
        above_key["high"].alias("above_high"),
        above_key["low"].alias("above_low"),
        (F.col("block") * WIDTH + kept).cast("long").alias("depth"),
        F.coalesce(F.when(kept > 0, last["words"]), F.lit(0)).cast("long").alias("words"),
        *named,
    )


def _hashed_ends(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending, with commas.

    Ids are joined in ranges of consecutive ones. Only these texts are then hashed one after the
    other, so a node may hold any share of the conversations.
    """
    ends = blocks.where("end IS NOT NULL").select("conv_id", "end.*", F.shiftright("conv_id", 16).alias("range"))
    texts = ends.groupBy(*_KEY, "range").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def rows(done: list) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.string()], strict=True)], [*_KEY, "ends_sha256"])

        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids")), strict=True):
                if node == (high, low):
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (high, low), hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    ordered = texts.repartition(shuffle_partitions(blocks.sparkSession), *_KEY).sortWithinPartitions(*_KEY, "range")
    return ordered.mapInArrow(hashed, "high long, low long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), from the root that all share.

    ``conversations`` (``conv_id``) may name further ones, which have no turns if ``turns`` has
    none of them. Turns are in the order of ``turn``, nulls first, and of a hash of their content
    where equal; a repeated row is one more turn. A missing role or text is empty, and turns
    without a ``conv_id`` are left out. Without conversations there is no root.

    Columns: ``conv_id``, the smallest that begins so; ``depth`` in turns; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves`` below or at the node; ``saved_tokens``, the words
    that a shared tree saves there and below; ``ends_sha256``, the hash of the ids of
    conversations that end there.
    """
    if conversations is None:
        conversations = turns
    ids = F.col("conv_id").cast("long").alias("conv_id")
    blocks = stored(_blocks(turns.select(ids, "turn", "role", "text"), conversations.select(ids)), "turn-blocks")
    nodes = stored(_nodes(blocks, "MIN(conv_id) AS conv_id, COUNT(*) AS n_convs"), "prefixes")

    children = nodes.where("depth > 0").groupBy(*[F.col(a).alias(k) for a, k in zip(_ABOVE, _KEY, strict=True)]).agg(F.count("*").alias("n_children"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    saved = (F.col("n_convs") - 1) * F.col("words")
    owned = nodes.join(children, _KEY, "left").fillna(0, ["n_children"]).withColumn("saved", saved)
    owned = stored(
        owned.withColumns({"saved_above": F.sum("saved").over(path) - F.col("saved"), "parent": F.lag("conv_id").over(path)}),
        "owned-prefixes",
    )

    by_owner = owned.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _nodes(blocks.join(by_owner, "conv_id"), "SUM(saved) AS saved_below, SUM(leaves) AS n_leaves").select(*_KEY, "saved_below", "n_leaves")

    # Only the first node that a conversation owns has a parent owned by another.
    first = owned.where("parent IS NULL AND depth > 0").select(*_KEY, *_ABOVE)
    parents = owned.where("n_children > 0").select(*[F.col(k).alias(a) for k, a in zip(_KEY, _ABOVE, strict=True)], F.col("conv_id").alias("other_parent"), "n_children")
    parents = join_uneven(first, parents, _ABOVE, "n_children").select(*_KEY, "other_parent")

    whole = owned.join(below, _KEY).join(parents, _KEY, "left").join(_hashed_ends(blocks), _KEY, "left")
    return whole.select(
        "conv_id",
        "depth",
        F.coalesce("parent", "other_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
