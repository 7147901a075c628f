"""The tree of all conversations' shared beginnings, with totals of every subtree.

A node is one distinct sequence of first turns. Its id is an exclusive-or of one hash of 128 bits for each
turn and its place, so a window finds the ids of all beginnings of a conversation at once.

Subtree totals come from tree contraction. Each round rakes the leaves into their parents and
compresses unary chains: a node with one child left is taken out, its own numbers go to the
edge above its child, and the child moves up. So a chain shrinks by a constant share each round,
however long it is. Afterwards the nodes taken out are put back: the total of each is that of its
child and what it had itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.texts import read_table, stored

#: Conversations whose numbers differ only below this are one family, which shares its first one's opening.
FAMILY = 20

#: Each conversation takes fewer opening turns than this from its family.
MOST_SHARED = 4

#: Range of conversation ids listed in one piece of text, and pieces of a parent's children that are joined apart.
IDS_A_PIECE = 1_000
PIECES = 1_024


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``words`` and a 128-bit hash ``a``, ``b`` of every turn."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    # the length keeps role and text apart
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    return turns.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(digest).alias("a"),
        F.xxhash64(F.substring(digest, 33, 32), F.lit("b")).alias("b"),
    )


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Replace the first few turns of each conversation by those of its family's first one.

    How many, 0 to 3, follows from a checksum of the id. A conversation keeps its own later turns.
    """
    own = F.col("conv_id")
    first = own - F.pmod(own, F.lit(FAMILY))
    shared = F.pmod(F.crc32(own.cast("string").cast("binary")), F.lit(MOST_SHARED))
    members = turns.where("place = 1").select("conv_id", first.alias("first"), shared.alias("shared"))
    opening = turns.where((own == first) & (F.col("place") < MOST_SHARED)).withColumnRenamed("conv_id", "first")
    taken = members.join(opening, "first").where("place <= shared")
    kept = turns.where(F.col("place") > shared)
    columns = ["conv_id", "place", "words", "a", "b"]
    # a turnless conversation still counts at the root
    roots = members.select("conv_id", F.lit(0).alias("part"), *[F.lit(0).cast("long").alias(c) for c in columns[1:]])
    return (
        roots.unionByName(taken.select(F.lit(1).alias("part"), *columns))
        .unionByName(kept.select(F.lit(2).alias("part"), *columns))
    )


def beginnings(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns: ``node``, ``parent``, ``depth``, ``words``, ``ends``."""
    order = Window.partitionBy("conv_id").orderBy("part", "place")
    depth = turns.withColumns({"depth": F.row_number().over(order) - 1, "ends": F.lead("part").over(order).isNull()})
    placed = lambda c: F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64(c, "depth"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = depth.withColumns({"a": placed("a"), "b": placed("b")}).withColumns(
        {"to_a": F.bit_xor("a").over(so_far), "to_b": F.bit_xor("b").over(so_far)}
    )
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    a, b, to_a, to_b = (F.col(c) for c in ("a", "b", "to_a", "to_b"))
    parent = F.when(F.col("depth") > 0, pair(to_a.bitwiseXOR(a), to_b.bitwiseXOR(b)))
    return paths.select("conv_id", pair(to_a, to_b).alias("node"), parent.alias("parent"), "depth", "words", "ends")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ids that end at each node.

    Ids are listed in pieces of bounded size over all tasks. One task then reads a node's
    pieces in order, a batch at a time, because this hash can't be joined from parts.
    """
    piece = F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")
    listed = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    pieces = ends.groupBy("node", piece).agg(listed).select("node.a", "node.b", "piece", "ids")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == now:
                    state.update(b",")
                else:
                    if now:
                        found.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(found, columns=["a", "b", "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    found = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return found.mapInPandas(digest, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256"
    )


def rank(node: str, turn: int) -> Column:
    """A node's lot in a round of compressing: nodes lower than both neighbours are taken out."""
    return F.xxhash64(node, F.lit(turn))


def raked(live: DataFrame) -> DataFrame:
    """Nodes that still have children, with their leaves added in and the last child left, if it is one."""
    goes = F.col("children") == 0
    child = F.struct("node", "up_leaves", "up_saved")
    grouped = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.sum(F.when(goes, F.col("leaves") + F.col("up_leaves")).otherwise(0)).alias("more_leaves"),
        F.sum(F.when(goes, F.col("saved") + F.col("up_saved")).otherwise(0)).alias("more_saved"),
        F.count_if(~goes).alias("left"),
        F.min(F.when(~goes, child)).alias("child"),
    )
    return live.where(~goes).join(grouped, "node").select(
        "node", "parent", "up_leaves", "up_saved", "child", F.col("left").alias("children"),
        (F.col("leaves") + F.col("more_leaves")).alias("leaves"),
        (F.col("saved") + F.col("more_saved")).alias("saved"),
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node`` with ``leaves`` and ``saved`` summed over its subtree.

    ``nodes`` holds ``node``, ``parent``, the number of its ``children`` and its own ``saved``.
    """
    live = nodes.select(
        "node", "parent", "children", F.when(F.col("children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        "saved", F.lit(0).cast("long").alias("up_leaves"), F.lit(0).cast("long").alias("up_saved"),
    )
    totals, taken_out, turn = [], [], 0
    while live.take(1):
        totals.append(live.where("children = 0").select("node", "leaves", "saved"))
        lowest = (rank("node", turn) < rank("parent", turn)) & (rank("node", turn) < rank("child.node", turn))
        out = F.coalesce((F.col("children") == 1) & lowest, F.lit(False))
        rest = stored(raked(live).withColumn("out", out), "tree-rake")
        gone = rest.where("out")
        taken_out.append(
            gone.select(
                "node",
                F.col("child.node").alias("child"),
                (F.col("leaves") + F.col("child.up_leaves")).alias("leaves"),
                (F.col("saved") + F.col("child.up_saved")).alias("saved"),
            )
        )
        moved = gone.select(
            F.col("child.node").alias("node"),
            F.col("parent").alias("new_parent"),
            (F.col("leaves") + F.col("up_leaves")).alias("more_leaves"),
            (F.col("saved") + F.col("up_saved")).alias("more_saved"),
        )
        live = stored(
            rest.where("not out").join(moved, "node", "left").select(
                "node",
                F.coalesce("new_parent", "parent").alias("parent"),
                "children",
                "leaves",
                "saved",
                (F.col("up_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("up_leaves"),
                (F.col("up_saved") + F.coalesce("more_saved", F.lit(0))).alias("up_saved"),
            ),
            "tree-compress",
        )
        turn += 1
    if not totals:
        return live.select("node", "leaves", "saved")
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    return expanded(union(taken_out), union(totals))


def expanded(links: DataFrame, totals: DataFrame) -> DataFrame:
    """Add to ``totals`` the nodes taken out: each has the total of its ``child`` and what it had itself.

    A child may have been taken out too, in a later round. Such links are joined to each other, so that
    they reach twice as far each time.
    """
    numbers = ["leaves", "saved"]
    beyond = lambda frame, *more: frame.select(F.col("node").alias("child"), F.struct(*numbers, *more).alias("below"))
    summed = [(F.col(n) + F.col(f"below.{n}")).alias(n) for n in numbers]
    links = stored(links, "tree-links")
    while links.take(1):
        met = stored(links.join(beyond(totals), "child", "left"), "tree-expand")
        totals = totals.unionByName(met.where("below is not null").select("node", *summed))
        left = met.where("below is null").drop("below")
        links = stored(left.join(beyond(links, "child"), "child").select("node", "below.child", *summed), "tree-links")
    return totals


def prefix_tree(turns: DataFrame) -> DataFrame:
    """The nodes of the tree of ``turns`` (``conv_id``, ``part``, ``place``, ``words``, ``a``, ``b``)."""
    paths = stored(beginnings(turns), "beginnings")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("parent").alias("parent"),
        F.first("depth").cast("long").alias("depth"),
        F.count("*").alias("n_convs"),
        F.first("words").alias("words"),
    )
    nodes = stored(nodes.withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(PIECES)).cast("int")), "tree-nodes")

    # a parent may have a large share of all nodes as children, so they meet it in pieces
    pieces = nodes.where("parent is not null").groupBy("parent", "piece").agg(F.count("*").alias("n"))
    children = pieces.groupBy(F.col("parent").alias("node")).agg(F.sum("n").alias("children"))
    named = pieces.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("n")
    full = nodes.join(children, "node", "left").join(named, ["parent", "piece"], "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("children", F.lit(0).cast("long")).alias("children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    full = stored(full, "tree")
    totals = subtree_totals(full).select("node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    digests = id_digests(paths.where("ends").select("node", "conv_id"))
    return full.join(totals, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def shared_beginnings(conversations: DataFrame, share_openings: bool = False) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    A node is named by its ``depth`` and ``conv_id``, the smallest conversation that starts with it;
    ``saved_tokens`` are the words that need not be read again when the beginnings are
    kept, over its subtree. Turns are ordered by ``turn``, null first, then by role and text, and repeated
    rows are turns of their own. A null role or text counts as empty and a null ``conv_id`` plays no part,
    like other columns. An empty table gives no rows. One task orders a conversation's turns, on disk if need be.
    """
    turns = stored(numbered_turns(conversations), "turns")
    if share_openings:
        return prefix_tree(with_shared_openings(turns))
    roots = turns.where("place = 1").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("place", "words", "a", "b")])
    return prefix_tree(roots.unionByName(turns).withColumn("part", F.lit(0)))


def conversation_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tree of all conversations, each with its family's opening."""
    return shared_beginnings(read_table(spark, sf_dir, "conversations"), share_openings=True)
