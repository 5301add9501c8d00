"""The trie of conversation beginnings, built as a burst trie.

Every beginning that conversations share is a node. Conversations lie as suffixes
in containers under trie heads. A container that too many conversations run through
bursts by their next turn: its top becomes a head, and each next turn gets a
container of its own. What remains is sorted, and one sweep over a container's
suffixes in trie order closes its nodes, with all sums over their subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.source_mixing import word_count
from staylens.sources.workspace import fresh_folder

#: Conversations that a container may hold before it bursts.
CONTAINER_SIZE = 4096
#: Most heads there can be: containers grow where smaller ones would give more.
MOST_HEADS = 100_000
#: Conversations with the same turns travel in blocks of up to 2**9 ids.
BLOCK_BITS = 9

NODES = pa.schema([
    ("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("head", pa.bool_()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
])
NODE_TYPES = ", ".join(
    f"{field.name} {({'int64': 'long', 'bool': 'boolean'}).get(str(field.type), str(field.type))}" for field in NODES)


def conversation_steps(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's way through the trie: a row for the root and one per turn.

    ``a`` and ``b`` identify the node reached: running hashes over the turns so far,
    each hashed with its position. ``last`` marks where a conversation ends.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("turns"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), word_count(text).alias("words"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    steps = said.unionByName(ids.distinct().withColumn("turns", F.lit(0)), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy("turns", F.col("turn").asc_nulls_first(), "role", "a", "b")
    to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = steps.withColumn("depth", F.row_number().over(in_order) - 1)
    hashed = placed.select(
        "*", F.when(F.col("depth") > 0, F.xxhash64("depth", "a", "b")).otherwise(0).alias("x"),
        F.when(F.col("depth") > 0, F.xxhash64("b", "a", "depth")).otherwise(0).alias("y"))
    return hashed.select(
        "conv_id", "depth", F.bit_xor("x").over(to_here).alias("a"), F.bit_xor("y").over(to_here).alias("b"),
        F.coalesce("words", F.lit(0)).alias("words"), F.lead("depth").over(in_order).isNull().alias("last"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None,
               container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per node: each distinct sequence of first turns, from the root without turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A conversation's turns follow by ``turn``, null first; equal numbers follow
    by role, then in a fixed order of their texts. Repeated rows are turns of their own.
    A null role or text is empty. Turns without a ``conv_id`` are left out.
    ``conversations`` lists further ``conv_id`` values, which count also without turns.
    Without any conversation there is no node.

    A node's members are the conversations that begin with it. ``conv_id`` is the
    smallest member, which with the ``depth`` names the node; ``parent_conv_id`` is its
    parent's. ``n_convs`` counts members and ``n_children`` the next turns found;
    ``n_leaves`` counts childless nodes in the subtree, the node itself included.
    ``saved_tokens`` is what storing each node once saves there: for every node, the words of its
    turn times the members beyond the first. ``ends_sha256`` is the SHA-256 of the ids, ascending
    and comma-joined, of the conversations that end at the node.

    Texts are hashed before the first shuffle. A conversation's turns travel as one row of about
    40 bytes a turn. Those equal in all turns share rows, so even a third of all conversations
    being copies leaves one task a few rows and a running digest. Tasks hold one way through the
    trie and the children along it, of which a container bounds the number.
    """
    spark = turns.sparkSession
    folder = fresh_folder(spark, "conversation-steps")
    conversation_steps(turns, conversations).write.parquet(folder)
    steps = spark.read.parquet(folder)
    node = ["depth", "a", "b"]
    # Each head takes more than `limit` of the rows, which bounds the broadcast table.
    limit = max(container_size, steps.count() // MOST_HEADS)
    heads = steps.groupBy(*node).agg(F.count_if(~F.col("last")).alias("longer"), F.min("conv_id").alias("low"))
    heads = heads.where(F.col("longer") > limit).drop("longer")
    ways = (
        steps.join(F.broadcast(heads), node, "left").groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(*node, "words", "low"))).alias("way"), F.count("low").cast("int").alias("n_heads"))
        .withColumn("end", F.element_at("way", -1))
    )
    blocks = ways.groupBy("end", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("way").alias("way"), F.first("n_heads").alias("n_heads"))
    container = F.element_at("way", F.least(F.col("n_heads") + 1, F.size("way")))
    contained = blocks.repartition(container["a"], container["b"]).sortWithinPartitions("way", "block").select(
        F.col("way.a").alias("a"), F.col("way.b").alias("b"), F.col("way.words").alias("words"),
        F.slice("way.low", F.lit(1), F.col("n_heads")).alias("lows"),
        F.col("ids")[0].alias("first"), F.size("ids").alias("count"), F.array_join("ids", ",").alias("ids"))
    folder = fresh_folder(spark, "trie-nodes")
    contained.mapInArrow(sweep, NODE_TYPES).write.parquet(folder)
    swept = spark.read.parquet(folder)
    # Several tasks may have seen parts of a head's subtree; each counted what it saw once.
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = swept.where("head").groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums,
        F.max("ends_sha256").alias("ends_sha256"))
    nodes = swept.where("NOT head").drop("head").unionByName(merged)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


class Node:
    """A node on the way from the root to the suffix that the sweep has reached."""

    def __init__(self, key: tuple[int, int], words: int, low: int | None):
        self.key, self.words, self.head, self.low = key, words, low is not None, low
        #: Whether this task has the head's smallest member, and so counts the head itself.
        self.owned = False
        self.count = self.children = self.leaves = self.saved = 0
        self.ends = None
        self.waiting: list[list] = []


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's containers, whose suffixes arrive in trie order.

    Rows of heads hold this task's share of their sums.
    """
    stack: list[Node] = []
    done: list[list] = []

    def close() -> None:
        node, depth = stack.pop(), len(stack)
        parent = stack[-1] if stack else None
        once = node.owned if node.head else True
        leaves = node.leaves if node.head or node.children else 1
        saved = node.saved + (node.count - once) * node.words
        row = [depth, *node.key, node.head, node.low, None, node.count, node.children, leaves, saved,
               node.ends and node.ends.hexdigest()]
        for child in node.waiting:
            child[5] = node.low
        done.extend(node.waiting)
        if not parent:
            done.append(row)
            return
        if parent.head:
            row[5] = parent.low
            done.append(row)
        else:  # its smallest member is known when it closes
            parent.waiting.append(row)
            parent.low = node.low if parent.count == 0 else min(parent.low, node.low)
        parent.count += node.count
        parent.children += once
        parent.leaves += leaves
        parent.saved += saved

    for batch in batches:
        for a, b, words, lows, first, count, ids in zip(*(column.to_pylist() for column in batch.columns)):
            way = list(zip(a, b))
            shared = 0
            while shared < min(len(stack), len(way)) and stack[shared].key == way[shared]:
                shared += 1
            while len(stack) > shared:
                close()
            for depth in range(shared, len(way)):
                stack.append(Node(way[depth], words[depth], lows[depth] if depth < len(lows) else None))
            for node, low in zip(stack, lows):
                node.owned |= low == first
            end = stack[-1]
            if not end.head:
                end.low = first if end.count == 0 else min(end.low, first)
            end.count += count
            if end.ends is None:
                end.ends = hashlib.sha256(ids.encode())
            else:
                end.ends.update(f",{ids}".encode())
        yield _as_batch(done)
        done.clear()
    while stack:
        close()
    yield _as_batch(done)


def _as_batch(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(NODES)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, NODES)], schema=NODES)
