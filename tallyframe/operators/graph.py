"""Graph jobs over edge DataFrames: chains to a root, closures, components.

All three iterate joins until a fixed point and cut lineage with a reliable
checkpoint every round, so the plan stays small however many rounds run.

* ``chain_to_root`` follows parent pointers (employee -> manager) by pointer
  doubling: each round a node's pointer jumps as far as its target's
  pointer, so a chain of length n resolves in about log2(n) rounds.  Rows
  whose pointer already reached a root stop joining, so the root of a large
  hierarchy is never a hot join key.  Nodes caught in a pointer cycle are
  finished by a step-by-step walk that remembers the path.
* ``transitive_closure`` expands all start nodes breadth-first at once; the
  first round that reaches a pair gives its shortest depth.
* ``connected_components`` alternates the large-star and small-star
  operations of Kiveris et al., "Connected Components in MapReduce and
  Beyond" (SoCC 2014), which converge in O(log^2 n) rounds.  Every node ends
  up linked straight to the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import reliable_checkpoint


def _stable(df: DataFrame) -> DataFrame:
    return reliable_checkpoint(df)


def chain_to_root(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """For every node: ``depth`` (steps followed) and ``top`` (where the chain stops).

    A chain stops at a node whose parent is NULL or not a node, or before
    revisiting a node already on the chain.
    """
    ids = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = ids.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    step = ids.join(known, "parent", "left").select(
        "id", F.when(F.col("_known"), F.col("parent")).alias("nxt")
    )
    step = _stable(step)
    roots = step.filter(F.col("nxt").isNull()).select(F.col("id").alias("ptr"), F.lit(True).alias("ptr_root"))
    # state: ptr is where `dist` real steps lead; a root points to itself.
    state = (
        step.select(
            "id",
            F.coalesce("nxt", "id").alias("ptr"),
            F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        )
        .join(roots, "ptr", "left")
        .select("id", "ptr", "dist", F.coalesce("ptr_root", F.lit(False)).alias("ptr_root"))
    )
    state = _stable(state)
    done = state.filter("ptr_root")
    active = state.filter(~F.col("ptr_root"))
    finished = [done]
    span = 1
    final_round = False
    while True:
        remaining = active.count()
        if remaining == 0:
            break
        if final_round:
            break
        final_round = remaining <= span
        targets = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("ptr_root").alias("t_root"),
        )
        jumped = active.join(targets, "ptr").select(
            "id",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_root").alias("ptr_root"),
        )
        jumped = _stable(jumped)
        finished.append(jumped.filter("ptr_root"))
        active = _stable(jumped.filter(~F.col("ptr_root")))
        state = _stable(
            state.filter("ptr_root").unionByName(jumped)
        )
        span *= 2
    resolved = finished[0]
    for part in finished[1:]:
        resolved = resolved.unionByName(part)
    resolved = resolved.select("id", F.col("dist").cast("int").alias("depth"), F.col("ptr").alias("top"))
    cyclic = _walk_with_path(step, active.select("id"))
    return resolved.unionByName(cyclic)


def _walk_with_path(step: DataFrame, starts: DataFrame) -> DataFrame:
    """Step-by-step walk remembering the path; used only for chains that hit a cycle."""
    walk = starts.select(
        "id", F.col("id").alias("cur"), F.lit(0).alias("depth"), F.array(F.col("id")).alias("path")
    )
    walk = _stable(walk)
    out = []
    nxt = step.select(F.col("id").alias("cur"), "nxt")
    while not walk.isEmpty():
        moved = walk.join(nxt, "cur", "left")
        stop = F.col("nxt").isNull() | F.array_contains(F.col("path"), F.col("nxt"))
        out.append(moved.filter(stop).select("id", F.col("depth").cast("int").alias("depth"), F.col("cur").alias("top")))
        walk = _stable(
            moved.filter(~stop).select(
                "id",
                F.col("nxt").alias("cur"),
                (F.col("depth") + 1).alias("depth"),
                F.concat(F.col("path"), F.array(F.col("nxt"))).alias("path"),
            )
        )
    if not out:
        return starts.sparkSession.createDataFrame([], "id long, depth int, top long")
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All (src, dst) pairs joined by a chain of one or more edges, with shortest depth."""
    e = _stable(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    paths = e.select("src", "dst", F.lit(1).alias("depth"))
    frontier = paths
    depth = 1
    while True:
        step = (
            frontier.alias("p")
            .join(e.alias("e"), F.col("p.dst") == F.col("e.src"))
            .select(F.col("p.src").alias("src"), F.col("e.dst").alias("dst"))
            .distinct()
        )
        new = step.join(paths, ["src", "dst"], "left_anti")
        depth += 1
        new = _stable(new.select("src", "dst", F.lit(depth).alias("depth")))
        if new.isEmpty():
            break
        paths = _stable(paths.unionByName(new))
        frontier = new
    return paths


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the edge list, component = smallest node id."""
    e = edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    # Undirected simple edges stored as (larger, smaller).
    cur = _stable(
        e.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    count = cur.count()
    while True:
        nxt = _stable(_small_star(_stable(_large_star(cur))))
        n = nxt.count()
        if n == count and nxt.subtract(cur).isEmpty():
            cur = nxt
            break
        cur, count = nxt, n
    linked = cur.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(linked, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are (larger, smaller): every node u with its smaller neighbours v.
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    to_min = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = low.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_link).filter(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
