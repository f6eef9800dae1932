"""Tests for scalable joins, ordering and graph algorithms against brute-force implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from ledgerloom import limits
from ledgerloom.scaling import graphs, ordering
from ledgerloom.scaling.actions import run_concurrently
from ledgerloom.scaling.joins import (
    equi_join,
    is_broadcastable,
    skew_join,
    prefilter_by_keys,
)
from ledgerloom.scaling.numbering import Numbering
from tests.building import configured, capture_executed_plans
from tests.comparing import assert_same_rows

EDGES_SCHEMA = "src long, dst long"


def generate_mixed_topology_edges(seed: int) -> list[tuple[int, int]]:
    """Generate a hub, long one-way and bidirectional chains, a cycle with no inbound edges, and random edges."""
    rng = random.Random(seed)
    hub = [(0, n) for n in range(1, 25)]
    chain = list(pairwise([3, *rng.sample(range(100, 140), 40), 60]))
    chain += [
        edge
        for pair in pairwise([4, *range(300, 330), 61])
        for edge in (pair, pair[::-1])
    ]
    cycle = [(200, 201), (201, 202), (202, 200), (202, 203), (203, 61)]
    random_edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    return sorted(
        {(src, dst) for src, dst in hub + chain + cycle + random_edges if src != dst}
    )


def test_only_small_tables_of_known_size_are_broadcastable(spark, extract):
    small_df = extract.table("n long", [(1,)])
    assert is_broadcastable(small_df)
    assert not is_broadcastable(small_df, times=10**6)
    assert not is_broadcastable(spark.range(10**9).toDF("n").join(small_df, "n"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_equi_join(spark, extract, as_if_huge, how):
    skewed_df = spark.range(0, 240, 1, 6).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN id END AS key"
    )
    lookup_rows = [
        (1, "busy"),
        (1, "twice"),
        (None, "null"),
        (6, "rare"),
        (7, "unused"),
    ]
    lookup_df = extract.table("key long, name string", lookup_rows)
    expected_df = equi_join(skewed_df, lookup_df, ["key"], how, null_safe=True)
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key"], how, null_safe=True).collect(),
        expected_df.collect(),
    )


def test_large_table_is_prefiltered_by_small_side_join_keys(spark, extract):
    small_df = extract.table("key long", [(5,), (5,), (None,), (-1,)])
    large_df = spark.range(2_000_000).selectExpr("id AS key", "id * 2 AS twice")
    assert prefilter_by_keys(large_df, small_df, ["key"]).count() == 1
    assert_same_rows(
        skew_join(small_df, large_df, ["key"], "left").collect(),
        [(5, 10), (5, 10), (None, None), (-1, None)],
    )


@pytest.mark.parametrize(
    ("setting", "size"), [("1000", 1000), ("256k", 2**18), ("64MB", 2**26), ("7b", 7)]
)
def test_task_bytes_matches_advisory_partition_size(spark, setting, size):
    with configured(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": setting}
    ):
        assert limits.get_task_bytes(spark) == size


@pytest.mark.parametrize(("partitions", "payload"), [(40, "'exact copies'"), (1, "id")])
def test_skew_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, partitions, payload
):
    skewed_df = spark.range(0, 30_000, 1, partitions).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{payload} AS payload"
    )
    with configured(
        spark, {limits.TASK_ROWS: "250", "spark.sql.shuffle.partitions": "8"}
    ):
        joined_df = skew_join(skewed_df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


@pytest.mark.parametrize("task_rows", ["1000000", "1"])
def test_medians_are_exact(spark, extract, task_rows):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "far apart": [1e-300, 1e300],
        "ties": [0.0] * 30 + [1.0] * 29,
        "signs": [-5.0, -1e-9, -0.0, 0.0, 5e-324, 2.0],
        "negative": [-3.0, -2.0, -1.0, 8.0],
        "infinite": [-math.inf, 1.0, math.inf, math.inf, math.inf],
        "crowded": [1 + rng.random() * 1e-6 for _ in range(200)],
        "spread": [rng.lognormvariate(0, 9) for _ in range(301)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    with configured(spark, {limits.TASK_ROWS: task_rows}):
        medians_df = ordering.compute_exact_medians(
            extract.table("name string, x double", rows), ["name"], "x"
        )
        assert dict(medians_df.collect()) == {
            name: statistics.median(values) for name, values in groups.items()
        }


def test_prefix_sums_accumulate_across_range_buckets(extract, as_if_huge):
    df = extract.table(
        "name string, n long", [(name, n) for name in "ab" for n in range(100)]
    )
    bucketed_df = ordering.with_range_buckets(df, "name", F.desc("n"))
    prefix_sums_df = ordering.with_exclusive_prefix_sums(
        bucketed_df, ["name"], "bucket", F.desc("n"), {"before": "n"}
    )
    descending = range(99, -1, -1)
    expected = [
        (name, n, prefix_sum)
        for name in "ab"
        for n, prefix_sum in zip(descending, accumulate(descending, initial=0))
    ]
    assert bucketed_df.select("bucket").distinct().count() > 2
    assert_same_rows(prefix_sums_df.select("name", "n", "before").collect(), expected)


def test_node_ids_are_unique_despite_hash_collisions(extract):
    addresses_df = extract.table(
        "address string, token string",
        [(str(n), token) for n in range(30) for token in "ab"],
    )
    numbering = Numbering(addresses_df, ["token"], hash_bits=6)
    node_ids = [row.node for row in numbering.nodes.collect()]
    assert len(set(node_ids)) == 60 and min(node_ids) < 0 <= max(node_ids)
    assert_same_rows(
        numbering.with_number(addresses_df, "address", "node").collect(),
        numbering.nodes.collect(),
    )


def test_connected_components_match_brute_force(extract, as_if_huge):
    edges = generate_mixed_topology_edges(2)
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in graphs.connected_components(
        extract.table(EDGES_SCHEMA, edges)
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )


def test_find_roots_resolves_deep_chains_and_excludes_cycles(extract, as_if_huge):
    chain = [(n + 1, n) for n in range(20)]
    star = [(n, 5) for n in range(100, 130)]
    cycle = [(200, 201), (201, 200), (202, 201)]
    roots_df = graphs.find_roots(
        extract.table("node long, parent long", chain + star + cycle)
    )
    assert_same_rows(
        roots_df.collect(), [(n, 0, n) for n, _ in chain] + [(n, 0, 6) for n, _ in star]
    )


def generate_sparse_edges(seed: int) -> list[tuple[int, int]]:
    """Generate a sparse graph of mostly chains and forks, half its edges bidirectional, plus a ladder subgraph."""
    rng = random.Random(seed)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(480)]
    edges += [edge[::-1] for edge in edges[:240]] + [
        (70, node) for node in range(0, 400, 40)
    ]
    edges += [
        (0, 500),
        *((node, node + step) for node in range(500, 522) for step in (1, 2)),
    ]
    return sorted({(src, dst) for src, dst in edges if src != dst})


def test_nearest_sources_match_bfs_with_large_graph_plans(extract, as_if_huge):
    assert_matches_breadth_first_search(extract, generate_mixed_topology_edges(3))


def test_nearest_sources_match_bfs_on_deep_sparse_graph(extract):
    assert_matches_breadth_first_search(extract, generate_sparse_edges(5))


def test_search_advances_multiple_hops_per_iteration_on_ladder_graph(spark, extract):
    ladder = [
        (2 * level + i, 2 * level + 2 + j)
        for level in range(34)
        for i in (0, 1)
        for j in (0, 1)
    ]
    plans = capture_executed_plans(
        spark, lambda: assert_matches_breadth_first_search(extract, ladder)
    )
    assert sum("known_hops" in plan for plan in plans) <= 8


def assert_matches_breadth_first_search(extract, edges):
    sources = {0: "b", 70: "a", 999: "alone"}
    expected = frontier = {node: (0, name) for node, name in sources.items()}
    while frontier:
        candidates = sorted(
            (frontier[src], dst)
            for src, dst in edges
            if src in frontier and dst not in expected
        )
        frontier = {dst: (hops + 1, name) for (hops, name), dst in reversed(candidates)}
        expected = expected | frontier

    sources_df = extract.table("node long, source string", sources.items())
    actual_df = graphs.find_nearest_sources(
        extract.table(EDGES_SCHEMA, edges), sources_df
    )
    assert_same_rows(
        actual_df.collect(), [(node, *nearest) for node, nearest in expected.items()]
    )


def test_page_rank_matches_power_iteration(extract, as_if_huge):
    weighted_edges = [
        (src, dst, float(1 + src % 3 + dst % 5))
        for src, dst in generate_mixed_topology_edges(4)
    ]
    nodes = {node for src, dst, _ in weighted_edges for node in (src, dst)}
    out_weights = Counter()
    for src, _, weight in weighted_edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for src, dst, weight in weighted_edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {node: 0.2 / len(nodes) + 0.8 * contributions[node] for node in nodes}

    nodes_df = extract.table("token string, node long", [("t", node) for node in nodes])
    edges_df = extract.table(
        f"token string, {EDGES_SCHEMA}, weight double",
        [("t", *edge) for edge in weighted_edges],
    )
    ranks_df = graphs.page_rank(nodes_df, edges_df, "token", damping=0.8, iterations=3)
    assert_same_rows(ranks_df.select("node", "score").collect(), scores.items())


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
