"""Prefix tree of conversations: which beginnings they share, and what sharing their computation saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airspark.llm.common import stored, task_count, word_count

#: Levels of the tree that are summed up in one step.
BAND = 32
#: Conversation ids from one range of this size are joined to text at once.
ID_RANGE = 4096
NODE = "struct<depth: bigint, a: bigint, b: bigint>"
SUMS = ["n_leaves", "saved_tokens"]


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): every conversation's turns numbered from 1 in the order of ``turn``.

    A null turn comes first; equal ones go by role, then text. Null roles and texts become empty. Turns without a conv_id
    belong to no conversation and are left out. Turns are sorted in ranges, so a conversation of any length
    spreads over many tasks; each range then takes over the count of those before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            if not len(ids):
                continue
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            places = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff([*starts, len(ids)]))
            if ids[0] == last:
                places[: starts[1] if len(starts) > 1 else None] += count
            last, count = ids[-1], places[-1]
            task = np.full(len(ids), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(task), pa.array(places)], names=[*batch.schema.names, "task", "place"])

    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranges = rows.repartitionByRange(task_count(rows), *rows.columns).sortWithinPartitions(*rows.columns).drop("turn")
    added = [StructField("task", LongType()), StructField("place", LongType())]
    local = stored(ranges.mapInArrow(run, StructType([*ranges.schema.fields, *added])), "turns")
    counts = local.groupBy("conv_id", "task").agg(F.max("place").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a range can have begun before it: one row a task at most.
    begun = counts.select("conv_id", "task", F.sum("n").over(earlier).alias("before")).where("before > 0")
    joined = local.join(F.broadcast(begun), ["conv_id", "task"], "left")
    return joined.select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """Every distinct beginning of the conversations, as nodes of a tree.

    ``turns`` has conv_id, place (1, 2, ... in each conversation, as ``number_turns`` gives it), role and text, none null;
    ``conversations`` may list the conv_id of those without turns too. A node stands for the first ``depth`` turns, the
    root for none, and every conversation that begins so is its member.

    Returns for each node: conv_id (its smallest member), depth, parent_conv_id (its parent's conv_id; null for the root),
    n_convs (members), n_children, n_leaves (nodes without children below or at it), saved_tokens (words that need no
    second computation when members share theirs, summed over it and all below) and ends_sha256 (of the ids of those members
    that end there, ascending and comma-joined). No conversations give no rows.

    Nodes are summed up in bands of ``band`` levels: each adds to its ancestors within the band only. The top nodes
    of all bands then form a tree of their own, ``band`` times lower, whose totals are found the same way and
    passed on to the ancestors above each top. So no row multiplies by more than ``band``, and the number of
    rounds grows with the logarithm of the depth.
    """
    path = stored(_paths(turns, band), "paths")
    ids = path.select("conv_id", "node")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), _root_node().alias("node")))
    ends = stored(_ends(ids.groupBy("conv_id").agg(F.max("node").alias("node"))), "ends")

    nodes = _chains(path, band).join(ends, "node", "left").select(
        "node",
        "conv_id",
        "n_convs",
        (F.coalesce("n_ends", F.lit(0)) == F.col("n_convs")).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "chain",
        "above",
    )
    nodes = stored(nodes, "nodes")
    totals = _totals(path, nodes.select("node", "chain", "above", *SUMS), band)
    parent = F.when(F.size("chain") > 1, F.get("chain", F.size("chain") - 2)).otherwise(F.coalesce(F.element_at("above", -1), _root_node()))
    linked = nodes.select("node", "conv_id", "n_convs", "ends_sha256", parent.alias("parent"))
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("node").alias("n_children"))
    root = stored(_root(ids, ends, nodes), "root")
    found = linked.join(totals, "node").join(children, "node", "left").fillna(0, "n_children").unionByName(root, allowMissingColumns=True)
    parents = nodes.select("node", "conv_id").unionByName(root.select("node", "conv_id"))
    found = found.join(parents.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return found.select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", *SUMS, "ends_sha256")


def _root_node() -> Column:
    return F.struct(*(F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b")))


def _paths(turns: DataFrame, band: int) -> DataFrame:
    """(conv_id, place, node, words): the node that each conversation reaches with each turn.

    A node's key joins the hashes of all turns up to it, place included, by exclusive or: 128 bits that can be put together
    band by band.
    """
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = turns.select("conv_id", F.col("place").cast("bigint").alias("place"), said.alias("said"), word_count(F.col("text")).alias("words"))
    rows = rows.select("conv_id", "place", "words", F.xxhash64("said", "place").alias("a"), F.xxhash64("place", "said", F.lit(1)).alias("b"), _band(band).alias("band"))
    bands = rows.groupBy("conv_id", "band").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    begun = bands.select("conv_id", "band", *(F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in "ab")).where("band > 0")
    within = Window.partitionBy("conv_id", "band").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("conv_id", "band", "place", "words", *(F.bit_xor(c).over(within).alias(c) for c in "ab")).join(begun, ["conv_id", "band"], "left")
    key = (F.col(c).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in "ab")
    return rows.select("conv_id", "place", F.struct(F.col("place").alias("depth"), *key).alias("node"), "words")


def _band(band: int) -> Column:
    return F.floor((F.col("place") - 1) / band)


def _ends(ends: DataFrame) -> DataFrame:
    """(node, n_ends, ends_sha256) from the node where each conversation ends.

    Ids are joined to text in ranges of bounded size first. Each node's texts then pass through its digest one by one, so
    memory stays small however many conversations end there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, count = None, None, 0
        for batch in batches:
            done = []
            for key, ids, n in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("node", "ids", "n")), strict=True):
                if key != node:
                    if node is not None:
                        done.append((node, count, digest.hexdigest()))
                    node, digest, count = key, hashlib.sha256(), 0
                digest.update(("," * (count > 0) + ids).encode())
                count += n
            yield rows(done)
        if node is not None:
            yield rows([(node, count, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        node = pa.struct([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
        columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate((node, pa.int64(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, names=["node", "n_ends", "ends_sha256"])

    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = ranges.select("node", "range", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids"), F.size("ids").cast("bigint").alias("n"))
    return texts.repartition("node").sortWithinPartitions("node", "range").mapInArrow(run, f"node {NODE}, n_ends bigint, ends_sha256 string")


def _chains(path: DataFrame, band: int) -> DataFrame:
    """For each node: its members, and by the path of the smallest one the nodes from its band's top down to it (chain).

    A band's top also has ``above``: the chain of its parent.
    """
    within = Window.partitionBy("conv_id", "band").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = path.withColumn("band", _band(band)).withColumn("chain", F.collect_list("node").over(within))
    full = rows.where(F.col("place") % band == 0).select("conv_id", (F.col("place") + 1).alias("place"), F.col("chain").alias("above"))
    rows = rows.join(full, ["conv_id", "place"], "left")
    line = F.min_by(F.struct("chain", "above"), "conv_id").alias("line")
    grouped = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.max("words").alias("words"), line)
    return grouped.select("node", "conv_id", "n_convs", "words", "line.chain", "line.above")


def _totals(path: DataFrame, rows: DataFrame, band: int) -> DataFrame:
    """Sums of the values of ``rows`` (node, chain, above, SUMS) over each node and all below it."""
    add_up = lambda parts: parts.groupBy("node").agg(*(F.sum(c).alias(c) for c in SUMS))
    within = rows.select(F.explode("chain").alias("node"), *SUMS)
    tops = path.where(_band(band) > 0).where((F.col("place") - 1) % band == 0).withColumn("place", _band(band))
    if tops.isEmpty():
        return add_up(within)
    sums = stored(add_up(within), "sums")
    below = _totals(tops, _chains(tops, band).join(sums, "node"), band)
    passed = rows.where("above is not null").select("node", "above").join(below, "node").select(F.explode("above").alias("node"), *SUMS)
    return add_up(sums.unionByName(passed))


def _root(ids: DataFrame, ends: DataFrame, nodes: DataFrame) -> DataFrame:
    """The root's row, or none without conversations."""
    none = F.lit(None)
    parts = ids.select("conv_id", *(F.lit(0).alias(c) for c in ("n_convs", "n_children", *SUMS)), none.cast("string").alias("ends_sha256"))
    parts = parts.unionByName(ends.select(F.col("n_ends").alias("n_convs"), F.when(F.col("node") == _root_node(), F.col("ends_sha256")).alias("ends_sha256")), allowMissingColumns=True)
    parts = parts.unionByName(nodes.select((F.col("node.depth") == 1).cast("int").alias("n_children"), *SUMS), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", *SUMS)]
    total = parts.agg(F.min("conv_id").alias("conv_id"), *sums, F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return total.where("n_convs > 0").withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("node", _root_node())
