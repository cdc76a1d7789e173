"""The prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns, as prompts do that a server
caches. The trie is a table of nodes, built from hashes of all beginnings, and no conversation, node or chain
of turns is ever held by one task: turns are dealt out by ranges of their order, and a conversation that
spans several ranges is put together from one summary per range.

Subtree totals come from parallel tree contraction. Every round rakes the leaves into their parents and
compresses chains of nodes with a single child, so long conversations take few rounds. The nodes
taken out of chains get their totals back afterwards, in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absforge.llm.words import BYTE_BASE, WORD_BASE
from absforge.session import materialize, ship_package

# Two hashes, each a polynomial over the turns modulo 2^64, stand for a beginning.
BASES = np.array([BYTE_BASE, WORD_BASE], np.uint64)
NODE = ["conv_id", "depth"]
PARENT = ["parent_conv_id", "parent_depth"]
SEQUENCE = "part int, conv_id long, depth int, own0 long, above0 long, own1 long, above1 long, n_chars int"


def digest(role: Column, text: Column) -> Column:
    """A turn's identity, 16 bytes; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and hashes of each turn, counted from the conversation's first turn in this part."""
    last, depth, sums = None, 0, [0, 0]
    for batch in batches:
        if not len(batch):
            continue
        conv = batch.column("conv_id").to_numpy()
        turns = np.frombuffer(b"".join(batch.column("turn").to_pylist()), np.uint64).reshape(-1, 2)
        new = np.append(conv[0] != last, conv[1:] != conv[:-1])
        starts = np.flatnonzero(new)
        run = np.cumsum(new)  # run 0 goes on with the last conversation of the batch before
        place = np.arange(len(conv)) - np.append(0, starts)[run] + 1
        columns = {}
        for i, base in enumerate(BASES):
            power = np.cumprod(np.full(len(conv), base, np.uint64))
            scale = np.where(run == 0, np.array(pow(int(base), depth, 1 << 64), np.uint64), np.uint64(1))
            term = turns[:, i] * power[place - 1] * scale
            total = np.cumsum(term, dtype=np.uint64)
            before = np.append(np.array(-sums[i] % (1 << 64), np.uint64), (total - term)[starts])[run]
            columns[f"own{i}"] = total - before
            columns[f"above{i}"] = total - before - term
        place[run == 0] += depth
        last, depth = conv[-1], int(place[-1])
        sums = [int(columns[f"own{i}"][-1]) for i in range(2)]
        hashes = {name: pa.array(x.view(np.int64)) for name, x in columns.items()}
        yield pa.record_batch({"part": batch.column("part"), "conv_id": batch.column("conv_id"),
                               "depth": pa.array(place.astype(np.int32)), **hashes, "n_chars": batch.column("n_chars")})


def _carried(ends: list) -> dict:
    """Per part, what its first conversation had in earlier parts: turns and hashes.

    ``ends`` has first and last conversation and the values of the last turn for each part, in order.
    """
    carried, conv, turns, sums = {}, None, 0, [0, 0]
    for part, first, last, depth, *own in ends:
        if first == conv:
            carried[part] = (conv, turns, sums)
        if not (first == last == conv):
            conv, turns, sums = last, 0, [0, 0]
        sums = [(s + x * pow(int(b), turns, 1 << 64)) % (1 << 64) for s, x, b in zip(sums, own, BASES)]
        turns += depth
    return carried


def beginnings(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """(conv_id, depth, own0, own1, above0, above1, n_chars) for every turn: hashes of the conversation up to
    this turn, and up to the one before.

    ``turns`` has the columns conv_id, turn (its digest), n_chars and those of ``order``, which turns are
    sorted by, nulls first. Turns that are equal there go by digest.
    """
    spark = turns.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["conv_id", *order, "turn"]
    rows = materialize(turns.where("conv_id is not null").repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                       .select(F.spark_partition_id().alias("part"), "conv_id", "turn", "n_chars")
                       .mapInArrow(_runs, SEQUENCE))
    end = F.max(F.struct("conv_id", "depth", "own0", "own1"))
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("first"), end.alias("end")).orderBy("part").collect()
    carried = _carried([(r.part, r.first, *r.end) for r in ends])
    if not carried:
        return rows.drop("part")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {name: batch.column(name).to_numpy().copy() for name in batch.schema.names}
            for part in np.unique(table["part"]):
                conv, turns, sums = carried.get(part, (None, 0, None))
                rows = np.flatnonzero((table["part"] == part) & (table["conv_id"] == conv)) if sums else []
                if len(rows):
                    table["depth"][rows] += turns
                    for i, base in enumerate(BASES):
                        shift, start = (np.uint64(x) for x in (pow(int(base), turns, 1 << 64), sums[i]))
                        for name in (f"own{i}", f"above{i}"):
                            table[name][rows] = (table[name][rows].view(np.uint64) * shift + start).view(np.int64)
            yield pa.record_batch({name: pa.array(x) for name, x in table.items()})

    return materialize(rows.mapInArrow(joined, SEQUENCE).drop("part"))


def _depth_order(depth: Column) -> Column:
    """How often 2 divides a depth. Between two nodes of a chain with the same value lies one with a higher."""
    return F.bit_count(depth.bitwiseAND(-depth) - 1)


def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """(conv_id, depth, values) where each value is its sum over the node's subtree, the node included.

    ``nodes`` has conv_id and depth, which name a node, parent_conv_id and parent_depth (null for a root),
    n_children and the values, whole numbers.
    """
    state = [*NODE, *PARENT]
    tree = nodes.select(*state, F.col("n_children").alias("n"), *values)
    rounds = []
    while True:
        # Rake: leaves give their sums to their parents and leave the tree.
        leaf = F.col("n") == 0
        below = tree.where("parent_depth is not null").groupBy(*PARENT).agg(
            F.count_if(leaf).alias("raked"), F.max(F.when(~leaf, F.struct(*NODE))).alias("child"),
            *[F.sum(F.when(leaf, F.col(v)).otherwise(0)).alias(v) for v in values]).toDF(*NODE, "raked", "child", *values)
        a, b = tree.alias("a"), below.alias("b")
        raked = a.join(b, NODE, "left").select(
            *[F.col(f"a.{c}") for c in state], F.col("a.n").alias("before"),
            (F.col("a.n") - F.coalesce("raked", F.lit(0))).alias("n"), "child", *[(F.col(f"a.{v}") + F.coalesce(f"b.{v}", F.lit(0))).alias(v) for v in values])
        # Compress: a node with one child gives way to it if it comes first in the order of its chain.
        mine = _depth_order(F.col("depth"))
        single = (F.col("n") == 1) & F.col("parent_depth").isNotNull() & (
            mine < _depth_order(F.col("parent_depth"))) & (mine < _depth_order(F.col("child.depth")))
        step = materialize(raked.withColumn("out", F.when(F.col("before") == 0, "leaf").when(single, "chain")))
        rounds.append(step)
        tree = step.where("out is null")
        if tree.isEmpty():
            break
        chain = step.where("out = 'chain'")
        none = F.lit(None).cast(step.select(F.struct(*PARENT)).schema[0].dataType)
        told = chain.select(F.inline(F.array(
            F.struct(F.col("child.conv_id"), F.col("child.depth"), F.struct(*PARENT).alias("parent"),
                     *[F.lit(0).cast("long").alias(v) for v in values]),
            F.struct(F.col("parent_conv_id").alias("conv_id"), F.col("parent_depth").alias("depth"), none.alias("parent"),
                     *[F.col(v).cast("long").alias(v) for v in values]))))
        told = told.groupBy(*NODE).agg(F.max("parent").alias("parent"), *[F.sum(v).alias(v) for v in values])
        a, b = tree.alias("a"), told.alias("b")
        tree = a.join(b, NODE, "left").select(
            *[F.col(f"a.{c}") for c in NODE], *[F.coalesce(f"b.parent.{c}", f"a.{c}").alias(c) for c in PARENT], "n",
            *[(F.col(f"a.{v}") + F.coalesce(f"b.{v}", F.lit(0))).alias(v) for v in values])
    # Expand: a node taken out of a chain has its own sum and that of the child it gave way to.
    known = None
    for step in reversed(rounds):
        if known is not None:
            a, b = step.where("out = 'chain'").alias("a"), known.alias("b")
            back = a.join(b, (F.col("a.child.conv_id") == F.col("b.conv_id")) & (F.col("a.child.depth") == F.col("b.depth")))
            known = known.union(materialize(back.select(
                *[F.col(f"a.{c}") for c in NODE], *[(F.col(f"a.{v}") + F.col(f"b.{v}")).alias(v) for v in values])))
        leaves = step.where("out = 'leaf'").select(*NODE, *values)
        known = leaves if known is None else known.union(leaves)
    return known


def prefix_trie(turns: DataFrame, order: Sequence[str], conversations: DataFrame | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has conv_id, role and text, and the columns that a conversation's turns are sorted by, nulls
    first; turns equal in these go by a digest of role and text. Null roles and texts are empty ones, rows
    without a conv_id belong to no conversation. ``conversations`` (conv_id) may name more than ``turns``
    does: those have no turns and end at the root. No conversation gives no node.

    Nodes: conv_id (the smallest that begins so) and depth name a node; parent_conv_id; n_convs that begin so;
    n_children; n_leaves in the subtree, the node itself included; saved_chars, the characters that need not be
    read again in the subtree when every node is read once. Ends: conv_id, and node_conv_id and depth of the
    node that is the whole conversation.
    """
    keys = {f"order{i}": turns[name] for i, name in enumerate(order)}
    rows = beginnings(turns.select("conv_id", *[c.alias(name) for name, c in keys.items()],
                                   digest(turns["role"], turns["text"]).alias("turn"),
                                   F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")), list(keys))
    named = rows.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = named.distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("own0"), zero.alias("own1"),
                                    zero.alias("above0"), zero.alias("above1"), F.lit(0).alias("n_chars"))
    rows = rows.select(*roots.columns).union(roots)
    key = ["depth", "own0", "own1"]
    found = materialize(rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("above0").alias("above0"),
        F.min("above1").alias("above1"), F.max("n_chars").alias("n_chars")))
    first = found.where("depth = 0").select("conv_id").first()
    # Children of the root, which may be most nodes, know their parent without a join.
    above = found.where("depth > 0").select(F.col("depth").alias("d"), F.col("own0").alias("o0"), F.col("own1").alias("o1"),
                                            F.col("conv_id").alias("parent"))
    deep = found.where("depth > 1").join(above, (F.col("depth") == F.col("d") + 1) & (F.col("above0") == F.col("o0"))
                                         & (F.col("above1") == F.col("o1")))
    shallow = found.where("depth <= 1").withColumn(
        "parent", F.when(F.col("depth") == 1, F.lit(first[0] if first else None)))
    saved = ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_chars")
    nodes = materialize(deep.select(*shallow.columns).union(shallow).select(
        *NODE, F.col("parent").alias(PARENT[0]), F.when(F.col("depth") > 0, F.col("depth") - 1).alias(PARENT[1]),
        "n_convs", saved))
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    nodes = materialize(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))
                        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")))
    sums = subtree_sums(nodes, ["n_leaves", "saved_chars"])
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    ends = ends.join(found.select(*key, F.col("conv_id").alias("node_conv_id")), key)
    return (nodes.drop("n_leaves", "saved_chars", PARENT[1]).join(sums, NODE),
            ends.select("conv_id", "node_conv_id", "depth"))
