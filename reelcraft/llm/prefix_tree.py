"""Tree of the openings that conversations share, with totals over every subtree.

A node is a distinct sequence of opening turns. Totals over subtrees come from a
centroid decomposition of the tree. A component is split at its centroid, the lowest
node with at least half of the component's turns at or below it: what the centroid has
below it is added to all nodes on the path up to the component's top, and the rest
falls into components of at most half the turns. So the work is balanced however deep
or wide the tree is. Spark splits components until a task can hold them; tasks then go
on by themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.llm.tables import land

TASK_NODES = 20_000  # nodes of the largest component that is left to one task


def conversation_steps(turns: DataFrame, ids: DataFrame, id_col: str, turn_col: str, role_col: str,
                       text_col: str) -> DataFrame:
    """One row per conversation and depth, from the root (depth 0) on: the node reached,
    the node ``up`` from it, the steps ``left``, this one included, and its text's bytes.

    A node's key combines the hashes of all turns so far with their places, so equal
    openings have equal keys.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in (role_col, text_col))
    turns = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        *(F.xxhash64(F.lit(seed), role, text).alias(f"t{seed}") for seed in (1, 2)),
        F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "t1", "t2")
    placed = (turns.withColumn("depth", F.row_number().over(order))
              .withColumn("left", F.count("*").over(Window.partitionBy("conv")) - F.col("depth") + 1)
              .withColumns({f"h{n}": F.xxhash64("depth", f"t{n}") for n in (1, 2)})
              .withColumns({f"k{n}": F.bit_xor(f"h{n}").over(order.rowsBetween(Window.unboundedPreceding, 0))
                            for n in (1, 2)}))
    steps = land(placed.select(
        "conv", "depth", F.struct("k1", "k2").alias("node"),
        F.struct(*(F.col(f"k{n}").bitwiseXOR(F.col(f"h{n}")).alias(f"k{n}") for n in (1, 2))).alias("up"),
        "left", "bytes"), "conversation-steps")
    root = F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"))
    starts = (ids.select(F.col(id_col).alias("conv")).dropna().distinct()
              .join(steps.where("depth = 1").select("conv", "left"), "conv", "left")
              .select("conv", F.lit(0).alias("depth"), root.alias("node"), F.lit(None).cast("struct<k1: long, k2: long>").alias("up"),
                      (F.coalesce("left", F.lit(0)) + 1).alias("left"), F.lit(0).cast("long").alias("bytes")))
    return land(steps.unionByName(starts), "conversation-steps")


def split_components(nodes: DataFrame, steps: DataFrame, task_nodes: int) -> DataFrame:
    """Split components until none has more than ``task_nodes`` nodes.

    ``nodes`` has a component's top in ``part``, its turns at or below each node in
    ``below``, what a node adds to totals in ``leaf`` and ``saved``, and what earlier
    splits found below it in ``leaves_below`` and ``saved_below``.
    """
    while True:
        large = (nodes.groupBy("part").agg(F.count("*").alias("size"), F.max("below").alias("all"))
                 .where(F.col("size") > task_nodes))
        centroid = F.struct("below", "node", "depth", "conv", "leaf", "saved")
        cuts = land(nodes.join(large, "part").where(2 * F.col("below") >= F.col("all"))
                    .groupBy("part").agg(F.min(centroid).alias("cut")).select("part", "cut"), "centroids")
        if cuts.isEmpty():
            return nodes
        # Nodes deeper than the centroid whose conversation passes through it are below it.
        children = (steps.join(cuts, F.col("up") == F.col("cut.node"))
                    .select("part", "conv", F.col("node").alias("child"), F.col("depth").alias("child_depth")))
        nodes = land(nodes.join(children, ["part", "conv"], "left")
                     .withColumn("child", F.when(F.col("depth") >= F.col("child_depth"), F.col("child")))
                     .drop("child_depth"), "split-nodes")
        removed = (nodes.where("child is not null").groupBy("part")
                   .agg(F.sum("leaf").alias("cut_leaves"), F.sum("saved").alias("cut_saved")))
        path = (steps.alias("s").join(cuts.join(removed, "part", "left").alias("c"),
                                      (F.col("s.conv") == F.col("cut.conv")) & (F.col("s.depth") <= F.col("cut.depth")))
                .select("part", "s.node", "cut", "cut_leaves", "cut_saved"))
        is_cut = F.coalesce(F.col("node") == F.col("cut.node"), F.lit(False))

        def found_below(measure: str, removed: str) -> F.Column:
            own = F.when(is_cut, F.lit(0)).otherwise(F.coalesce(f"cut.{measure}", F.lit(0)))
            return own + F.coalesce(removed, F.lit(0))

        nodes = land(nodes.join(path, ["part", "node"], "left").select(
            "node", "up", "conv", "depth", "n_convs", "leaf", "saved",
            F.when(is_cut, F.col("node")).otherwise(F.coalesce("child", "part")).alias("part"),
            (F.col("below") - F.coalesce("cut.below", F.lit(0))).alias("below"),
            (F.col("leaves_below") + found_below("leaf", "cut_leaves")).alias("leaves_below"),
            (F.col("saved_below") + found_below("saved", "cut_saved")).alias("saved_below")), "split-nodes")


def component_totals(parents: list[int], weights: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` over the subtree of every node of a forest.

    ``parents`` holds each node's parent, which comes before it, or -1 for a top.
    ``weights`` are the conversations that pass through each node.
    """
    trees, tree = {}, []
    for node, parent in enumerate(parents):
        tree.append(tree[parent] if parent >= 0 else node)
        trees.setdefault(tree[node], []).append(node)
    waiting, totals = list(trees.values()), values.copy()
    while waiting:
        component = waiting.pop()
        if len(component) == 1:
            continue
        top, below = component[0], {node: weights[node] for node in component}
        for node in reversed(component[1:]):
            below[parents[node]] += below[node]
        centroid = next(node for node in reversed(component) if 2 * below[node] >= below[top])
        child = {}  # for nodes under the centroid: the child of the centroid above them
        parts = {}
        for node in component:
            if parents[node] == centroid:
                child[node] = node
            elif parents[node] in child:
                child[node] = child[parents[node]]
            if node != centroid:
                parts.setdefault(child.get(node), []).append(node)
        waiting.extend(parts.values())
        found = values[list(child)].sum(axis=0)
        totals[centroid] += found
        found = found + values[centroid]
        while centroid != top:
            centroid = parents[centroid]
            totals[centroid] += found
    return totals


def _task_totals(nodes: pd.DataFrame) -> pd.DataFrame:
    """Totals of all nodes of whole components."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    place = {key: at for at, key in enumerate(zip(nodes["k1"], nodes["k2"]))}
    parents = [-1 if top else place[up] for top, up in zip(nodes["top"], zip(nodes["up1"], nodes["up2"]))]
    totals = component_totals(parents, nodes["n_convs"].tolist(), nodes[["leaf", "saved"]].to_numpy())
    return nodes[["k1", "k2"]].assign(n_leaves=totals[:, 0], saved_tokens=totals[:, 1])


def ending_conversations(steps: DataFrame) -> DataFrame:
    """Per node the digest of the ids of the conversations that end there. The ids pass
    by in order and are not held together."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found = []
        for key, members in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(str(next(members)[2]).encode())
            for member in members:
                digest.update(f",{member[2]}".encode())
            found.append((*key, digest.hexdigest()))
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=["k1", "k2", "ends_sha256"])
                found = []
        yield pd.DataFrame(found, columns=["k1", "k2", "ends_sha256"])

    return (steps.where("left = 1").select("node.k1", "node.k2", "conv").repartition("k1", "k2")
            .sortWithinPartitions("k1", "k2", "conv")
            .mapInPandas(digests, "k1 long, k2 long, ends_sha256 string")
            .select(F.struct("k1", "k2").alias("node"), "ends_sha256"))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, task_nodes: int = TASK_NODES,
                id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row per distinct opening: ``conv_id`` (the smallest conversation that starts
    so), ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.

    ``saved_tokens`` are the bytes that need no second processing in the whole subtree
    when every shared turn is processed once. ``ends_sha256`` is the digest of the ids
    of the conversations that end at the node, in order and joined by commas.

    Turns are ordered by ``turn_col`` (null first), then by role and a hash of the text;
    repeated turns stay. Null roles and texts are empty; turns without a conversation are left out.
    ``ids`` may list conversations that have no turns: they end at the root. Without
    conversations there are no nodes. Other columns are not read.
    """
    steps = conversation_steps(turns, turns if ids is None else ids, id_col, turn_col, role_col, text_col)
    zero = F.lit(0).cast("long")
    nodes = (steps.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.min("up").alias("up"),
        F.count("*").alias("n_convs"), F.sum("left").alias("below"), F.max("bytes").alias("bytes"))
        .withColumns({"leaf": (F.col("below") == F.col("n_convs")).cast("long"),
                      "saved": (F.col("n_convs") - 1) * F.col("bytes"),
                      "leaves_below": zero, "saved_below": zero,
                      "part": F.struct(zero.alias("k1"), zero.alias("k2"))}).drop("bytes"))
    nodes = split_components(land(nodes, "opening-nodes"), steps, task_nodes)
    tasks = -(-nodes.count() // task_nodes) or 1
    totals = (nodes.select("node.*", *(F.coalesce(f"up.k{n}", zero).alias(f"up{n}") for n in (1, 2)),
                           "depth", "n_convs", "leaf", "saved", (F.col("node") == F.col("part")).alias("top"),
                           F.pmod(F.xxhash64("part"), F.lit(tasks)).alias("task"))
              .groupBy("task").applyInPandas(_task_totals, "k1 long, k2 long, n_leaves long, saved_tokens long")
              .select(F.struct("k1", "k2").alias("node"), "n_leaves", "saved_tokens"))
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("up"), F.col("conv").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(children, "node", "left").join(ending_conversations(steps), "node", "left")
            .join(parents, "up", "left")
            .select(F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id",
                    "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    (F.col("n_leaves") + F.col("leaves_below")).alias("n_leaves"),
                    (F.col("saved_tokens") + F.col("saved_below")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
