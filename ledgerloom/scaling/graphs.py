"""Graph algorithms implemented as joins and aggregations over ``(src, dst)`` edges with numeric node IDs.

Each iteration is materialized in the shared checkpoint directory, so losing an executor costs at most part of one
iteration. All joins on a node use ``SkewedRows``, because a hub may account for a large share of the edges.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.scaling.joins import (
    SkewedRows,
    broadcast_if_small,
    is_broadcastable,
    skew_join,
    prefilter_by_keys,
)
from ledgerloom.sources.scratch import materialize

# Merge per-iteration search results beyond this count, so that the query plan does not grow with search depth.
_MAX_UNMERGED_RESULTS = 8
# Maximum edges traversed per materialized iteration. The stride doubles up to this limit while the frontier is small.
_MAX_STRIDE = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labelling each component with an arbitrary member. Edge direction is ignored.

    Uses randomised contraction, based on Bögeholz, Brand and Todor (2020). Each node finds its lowest-hashed
    neighbour and that neighbour's lowest-hashed neighbour, and takes the lower-hashed of the two as its representative.
    Nodes with the same representative are merged. Each iteration collapses stars and shrinks chains by a constant
    factor, so only a few iterations are needed, each on a smaller graph.
    """
    levels = []
    edges = materialize(_to_undirected_edges(edges, "src", "dst"))
    while not levels or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(levels))
        levels.append(representatives)
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
            )
        edges = materialize(
            _to_undirected_edges(
                edges.filter("src_leader != dst_leader"), "src_leader", "dst_leader"
            )
        )

    components = levels.pop().toDF("node", "component")
    for representatives in reversed(levels):
        merged = skew_join(
            representatives, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.selectExpr(
        f"least({src_col}, {dst_col}) AS src", f"greatest({src_col}, {dst_col}) AS dst"
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    one_hop = materialize(
        neighbours.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64({seed}, other)) AS step")
        )
    )
    representative_expr = (
        f"if(xxhash64({seed}, step) < xxhash64({seed}, next_step), step, next_step)"
    )
    two_hop = skew_join(one_hop, one_hop.toDF("step", "next_step"), ["step"])
    return materialize(two_hop.selectExpr("node", f"{representative_expr} AS leader"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` pairs to ``(node, root, depth)``, where ``depth`` is the distance to the root.

    Uses pointer jumping, which doubles the distance covered in each iteration. Nodes leading into a cycle are omitted.
    """
    pointers = materialize(
        parents.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
        )
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_all([pointers, *resolved]).toDF(
            "ancestor", "further", "further_depth", "further_arrived"
        )
        resolved.append(pointers.filter("arrived"))
        pointers = materialize(
            skew_join(
                pointers.filter("NOT arrived"), ancestors, ["ancestor"], "left"
            ).selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                "depth + coalesce(further_depth, 0) AS depth",
                "coalesce(further_arrived, true) AS arrived",
            )
        )
        # Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes lead into cycles.
        if (
            pointers.filter("NOT arrived").isEmpty()
            or pointers.filter("arrived").isEmpty()
        ):
            return union_all([pointers.filter("arrived"), *resolved]).selectExpr(
                "node", "ancestor AS root", "depth"
            )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` for each node reachable from ``sources``, given as ``(node, source)``.

    Edges must be distinct. Ties are broken by the lowest source. Chains are first contracted into weighted edges, so
    the search takes one step per junction on a path rather than one per hop.
    """
    sources = materialize(sources.selectExpr("node", "0L AS hops", "source"))
    pruned_edges = skew_join(
        edges.select("src", "dst"),
        sources.selectExpr("node AS dst"),
        ["dst"],
        "left_anti",
    )
    contracted_edges = materialize(_contract_chains(pruned_edges))
    if is_broadcastable(contracted_edges):
        return _shortest_paths(
            lambda nodes: nodes.join(F.broadcast(contracted_edges), "node"), sources
        )
    with SkewedRows(contracted_edges, ["node"]) as out_edges:
        return _shortest_paths(out_edges.join, sources)


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Replace each edge with a weighted edge ``(node, dst, length)`` starting at the nearest upstream junction.

    A shortest path never backtracks. If an edge's ``src`` has exactly one predecessor other than its ``dst``, every
    shortest path using the edge comes through that predecessor. This detects both one-way and bidirectional chains.
    """
    predecessors = edges.groupBy("dst").agg(
        F.min("src").alias("one"), F.max("src").alias("other"), F.count("*").alias("n")
    )
    low_in_degree = materialize(
        predecessors.filter("n <= 2").selectExpr("dst AS src", "one", "other")
    )
    predecessor_expr = "CASE WHEN one = other OR other = dst THEN one WHEN one = dst THEN other END AS before"
    chain_edges = (
        skew_join(edges, low_in_degree, ["src"])
        .selectExpr("src", "dst", predecessor_expr)
        .filter("before != dst")
    )
    chains = find_roots(
        chain_edges.selectExpr(
            "struct(src, dst) AS node", "struct(before AS src, src AS dst) AS parent"
        )
    )
    return (
        edges.join(
            broadcast_if_small(chains.select("node.*", "root", "depth")),
            ["src", "dst"],
            "left",
        )
        .groupBy(F.expr("coalesce(root.src, src) AS node"), "dst")
        .agg(F.expr("min(coalesce(depth, 0)) + 1 AS length"))
    )


def _shortest_paths(
    join_edges: Callable[[DataFrame], DataFrame], sources: DataFrame
) -> DataFrame:
    """Run Bellman-Ford over ``(node, dst, length)`` edges, expanding only nodes improved in the previous iteration."""

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy("node")
            .agg(F.expr("min(struct(hops, source)) AS best"))
            .select("node", "best.*")
        )

    is_not_improved = F.expr(
        "node = known AND (hops > known_hops OR hops = known_hops AND source >= known_source)"
    )
    frontier, results, stride = sources, [sources], 1
    while not frontier.isEmpty():
        if len(results) > _MAX_UNMERGED_RESULTS:
            results = [materialize(keep_shortest(union_all(results)))]
        reached = [frontier]
        for _ in range(stride):
            reached.append(
                keep_shortest(
                    join_edges(reached[-1]).selectExpr(
                        "dst AS node", "hops + length AS hops", "source"
                    )
                )
            )
        candidates = keep_shortest(union_all(reached[1:])) if stride > 1 else reached[1]
        visited = union_all(results)
        if not is_broadcastable(visited):
            candidates = materialize(candidates)
            visited = prefilter_by_keys(visited, candidates, ["node"])
        visited = broadcast_if_small(
            visited.toDF("known", "known_hops", "known_source")
        )
        frontier = materialize(candidates.join(visited, is_not_improved, "left_anti"))
        results.append(frontier)
        stride = min(2 * stride, _MAX_STRIDE) if is_broadcastable(frontier) else 1
    return keep_shortest(union_all(results))


def page_rank(
    nodes: DataFrame, edges: DataFrame, group_col: str, damping: float, iterations: int
) -> DataFrame:
    """Add each node's PageRank ``score``, computed separately per ``group_col`` value. Edges must have a ``weight``.

    A score is the node's inflow along edges plus a uniform share (``even``) of the teleport and dangling-node mass.
    Each iteration materializes the per-node inflows and each group's total, which is stored under a null node.
    """
    group_sizes = materialize(nodes.groupBy(group_col).agg(F.expr("count(*) AS size")))
    out_weights = materialize(edges.groupBy("src").agg(F.expr("sum(weight) AS sent")))
    transitions = skew_join(
        skew_join(edges, group_sizes, [group_col]), out_weights, ["src"]
    ).selectExpr(
        group_col, "size", "src AS node", "dst", f"{damping}D * weight / sent AS share"
    )

    def with_score(rows: SkewedRows, inflows: DataFrame) -> DataFrame:
        with_inflow = rows.join(
            inflows.filter("node IS NOT NULL").select("node", "inflow"), "left"
        )
        base_scores = inflows.filter("node IS NULL").selectExpr(
            group_col, "(1 - inflow) / size AS even"
        )
        scored = with_inflow.join(
            broadcast_if_small(base_scores, bounded_by=group_sizes), group_col
        )
        return scored.selectExpr(
            "* EXCEPT (inflow, even)", "coalesce(inflow, 0) + even AS score"
        )

    inflows = group_sizes.selectExpr("*", "bigint(NULL) AS node", "0D AS inflow")
    with SkewedRows(materialize(transitions), ["node"]) as out_edges:
        for _ in range(iterations):
            grouped = with_score(out_edges, inflows).groupingSets(
                [["dst", group_col], [group_col]], "dst", group_col
            )
            totals = grouped.agg(
                F.expr("sum(score * share) AS inflow"), F.expr("max(size) AS size")
            )
            inflows = materialize(totals.withColumnRenamed("dst", "node"))
    return with_score(SkewedRows(nodes, ["node"]), inflows)
