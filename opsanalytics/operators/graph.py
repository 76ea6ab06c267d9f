"""Reachability over membership edges by breadth-first frontier joins.

Each round joins the current frontier to the edges, drops pairs already visited
(an anti-join, so cycles end), and checkpoints the new frontier to cut lineage. The
edges are partitioned by parent once, so rounds shuffle the frontier only.
The driver only reads the size of the new frontier, counted by the checkpoint job
itself; the number of rounds is the nesting depth, not the data size. Only the
frontier is checkpointed (reliably, to ``spark.checkpoint.dir``), so a lost executor
never forces a replay of earlier rounds.

The search for cycles first contracts the graph to find the edges that lie on cycles, in
a number of turns that grows with the logarithm of its size, and then walks only those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from opsanalytics.session import fresh_dir, work_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _cut_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same job (an observed metric)."""
    rows = Observation(f"graph-rows-{uuid.uuid4().hex}")
    cut = _cut(df.observe(rows, F.count(F.lit(1)).alias("n")))
    return cut, rows.get["n"]


def _edges_by_parent(edges: DataFrame) -> DataFrame:
    """Distinct (parent, child) edges, hash-partitioned by parent and checkpointed once.

    A checkpoint keeps its partitioning, so every round's join of the frontier on
    ``node == parent`` shuffles only the frontier, never the edges again. An adaptive plan
    settles its partitioning only while it runs, too late for the checkpoint to know it.
    """
    conf = edges.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _cut(edges.select("parent", "child").distinct().repartition("parent"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _gathered(visited: DataFrame, rounds: int) -> DataFrame:
    """``visited``, every ``GATHER_ROUNDS`` rounds stored anew as one table: in deep graphs a union of all
    frontiers would have ever more parts to plan and to read."""
    if rounds % GATHER_ROUNDS:
        return visited
    return _cut(visited.coalesce(int(visited.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _stored(df: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """``df`` stored as files, and the number of its rows for which ``where`` holds.

    Unlike a checkpoint, which keeps the size estimated for its plan, files have their true size.
    Estimates multiply with each join, so over many turns of joins they would grow without bound.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "graph")
    rows = Observation(f"graph-rows-{uuid.uuid4().hex}")
    df.observe(rows, F.count_if(F.expr(where)).alias("n")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), rows.get["n"]


# Edges that taking out one node may add beyond those it removes, so the edges stay within a
# small multiple of the input.
SPARE_EDGES = 3


def _mark_removable(edges: DataFrame, turn: int) -> DataFrame:
    """``edges`` less those touching a dead end (a node without an incoming or without an outgoing
    edge), with ``gone``: which end of the edge, 'parent' or 'child', can be taken out of the graph.

    A node can be taken out when joining its parents to its children adds few edges. Of two such
    neighbours only the one with the smaller hash goes, so no edge loses both ends at once.
    """
    def end(node: str, into: int) -> Column:
        return F.struct(F.col(node).alias("node"), F.lit(into).alias("into"), F.lit(1 - into).alias("out"))

    ends = edges.select(F.inline(F.array(end("parent", 0), end("child", 1))))
    into, out = F.col("into"), F.col("out")
    nodes = ends.groupBy("node").agg(F.sum("into").alias("into"), F.sum("out").alias("out")).filter(
        (into > 0) & (out > 0)).select("node", F.when(
            into * out <= into + out + SPARE_EDGES, F.struct(F.xxhash64("node", F.lit(turn)), "node")).alias("rank"))
    inner = edges.join(nodes.toDF("parent", "parent_rank"), "parent").join(nodes.toDF("child", "child_rank"), "child")
    stays = inner.filter(F.col("parent_rank").isNotNull() & F.col("child_rank").isNotNull()).select(
        F.when(F.col("parent_rank") > F.col("child_rank"), F.col("parent")).otherwise(F.col("child")).alias("node"),
        F.lit(True).alias("stays")).distinct()
    marked = inner.join(stays.toDF("parent", "parent_stays"), "parent", "left").join(
        stays.toDF("child", "child_stays"), "child", "left")
    return marked.select("parent", "child", F.when(
        F.col("parent_rank").isNotNull() & F.col("parent_stays").isNull(), "parent").when(
        F.col("child_rank").isNotNull() & F.col("child_stays").isNull(), "child").alias("gone"))


def _cyclic_parts(edges: DataFrame) -> DataFrame:
    """(node, part) for the nodes on cycles of two or more nodes; nodes on a common cycle share a part.

    The graph is contracted: each turn drops dead ends and takes out many nodes at once, joining
    their parents to their children, which keeps who reaches whom among the nodes left. A third
    or more of a sparse graph goes each turn, so the number of turns grows with the logarithm of
    the graph's size, not with its nesting depth. The turns are then undone, last first: a node
    belongs to a part when one of its parents and one of its children do.

    Where cycles leave a core too dense to contract, the core counts as one part, so a part may
    then also hold nodes on no cycle; nodes on a common cycle share a part all the same.
    """
    left, n = _stored(edges.filter(F.col("parent") != F.col("child")).distinct())
    turns: list[DataFrame] = []
    while n:
        marked, unmarked = _stored(_mark_removable(left, len(turns)), "gone IS NULL")
        if unmarked == n:
            break
        turns.append(marked)
        around = marked.filter(F.col("gone") == "child").select(F.col("child").alias("node"), "parent").join(
            marked.filter(F.col("gone") == "parent").select(F.col("parent").alias("node"), "child"), "node")
        left, n = _stored(marked.filter(F.col("gone").isNull()).select("parent", "child").unionByName(
            around.filter(F.col("parent") != F.col("child")).select("parent", "child")).distinct())
    core = left.select(F.explode(F.array("parent", "child")).alias("node"), F.lit("").alias("part")).distinct()
    parts, _ = _stored(core)
    for marked in reversed(turns):
        is_child = F.col("gone") == "child"
        beside = marked.filter(F.col("gone").isNotNull()).select(
            F.when(is_child, F.col("child")).otherwise(F.col("parent")).alias("taken"),
            F.when(is_child, F.col("parent")).otherwise(F.col("child")).alias("node"), is_child.alias("into"))
        joined = beside.join(parts, "node", "left").groupBy("taken", F.coalesce("part", "node").alias("part")).agg(
            F.bool_or("into").alias("into"), F.bool_or(~F.col("into")).alias("out")).filter("into AND out")
        parts, _ = _stored(parts.unionByName(joined.select(
            F.explode(F.array("taken", "part")).alias("node"), "part")).distinct())
    return parts


def _edges_on_cycles(edges: DataFrame) -> DataFrame:
    """``edges`` less those on no cycle: kept are edges inside a cyclic part, and self-loops."""
    parts = _cyclic_parts(edges)
    inside = edges.join(parts.toDF("parent", "part"), "parent").join(
        parts.toDF("child", "part"), ["child", "part"]).select("parent", "child")
    return inside.unionByName(edges.filter(F.col("parent") == F.col("child")))


# Reached (root, container, depth) rows up to which the set is broadcast to the member join:
# a few MB, counted exactly by the walk's own checkpoint jobs.
REACH_BROADCAST_ROWS = 100_000
GATHER_ROUNDS = 10


def _walk(container_edges: DataFrame, roots: DataFrame) -> tuple[DataFrame, int]:
    """(root, node, depth) for every container reachable from a root, and the row count."""
    spark = container_edges.sparkSession
    work_dir(spark, "graph")
    edges = _edges_by_parent(container_edges)
    frontier, total = _cut_counted(roots.select("root", F.col("root").alias("node")).distinct())
    visited = frontier.withColumn("depth", F.lit(0))
    depth = 0
    while True:
        depth += 1
        step = frontier.join(edges, frontier["node"] == edges["parent"]).select("root", F.col("child").alias("node"))
        nxt, added = _cut_counted(step.distinct().join(visited, ["root", "node"], "left_anti"))
        if added == 0:
            break
        total += added
        # visited is a union of checkpointed frontiers, so its lineage stays one level deep
        visited = _gathered(visited.unionByName(nxt.withColumn("depth", F.lit(depth))), depth)
        frontier = nxt
    return visited, total


def reachable_containers(container_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Containers reachable from each root, the root included at depth 0: (root, node, depth).

    ``container_edges``: (parent, child) between containers only. Breadth-first, so the
    depth recorded when a node is first reached is its shortest distance.
    """
    return _walk(container_edges, roots)[0]


def reachable_members(edges: DataFrame, roots: DataFrame, member_type: str, container_type: str = "group") -> DataFrame:
    """Members of ``member_type`` reachable from each root through nested containers.

    ``edges``: (parent, child, child_type), already normalised. ``roots``: (root).
    Returns (root, member_id, depth) with depth the shortest path length (direct = 1).
    Only ``container_type`` children are expanded; other types are never expanded.

    The iteration walks the container-to-container edges only; the (much larger)
    member edges are joined once at the end. When the reached set is within
    ``REACH_BROADCAST_ROWS`` (its exact size is known from the walk) it is broadcast, so
    the member edges are joined where they lie: a group holding a large share of all
    members is then no hot shuffle key. Repeated edges need no de-duplication first; the
    per-member minimum removes them after a map-side partial aggregation.
    """
    containers = edges.filter(F.col("child_type") == container_type)
    reach, reached = _walk(containers, roots)
    if reached <= REACH_BROADCAST_ROWS:
        reach = F.broadcast(reach)
    members = edges.filter(F.col("child_type") == member_type).select(
        F.col("parent").alias("node"), F.col("child").alias("member_id"))
    return reach.join(members, "node").groupBy("root", "member_id").agg(
        (F.min("depth") + 1).cast("int").alias("depth"))


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """Nodes that reach themselves through one or more edges, with the shortest cycle length.

    ``edges``: (parent, child). Edges on no cycle are dropped first, so the search follows
    cycles only: it takes as many rounds as the longest of the shortest cycles has edges,
    however deep the other nodes nest. A start node stops being expanded once its cycle is found.
    """
    spark = edges.sparkSession
    work_dir(spark, "graph")
    edges = _edges_by_parent(_edges_on_cycles(_stored(edges.select("parent", "child").distinct())[0]))
    frontier = _cut(edges.select(F.col("parent").alias("start"), F.col("child").alias("node")))
    visited = frontier
    found = []
    depth = 1
    while True:
        closed = frontier.filter(F.col("start") == F.col("node")).select(
            F.col("start").alias("group_id"), F.lit(depth).alias("cycle_length"))
        found.append(closed)
        open_front = frontier.join(closed.select(F.col("group_id").alias("start")), "start", "left_anti")
        depth += 1
        step = open_front.join(edges, open_front["node"] == edges["parent"]).select(
            "start", F.col("child").alias("node"))
        nxt, added = _cut_counted(step.distinct().join(visited, ["start", "node"], "left_anti"))
        if added == 0:
            break
        visited = _gathered(visited.unionByName(nxt), depth)
        frontier = nxt
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out.groupBy("group_id").agg(F.min("cycle_length").cast("int").alias("cycle_length"))
