"""Find connected components of texts that share a sketch key and are verified similar, without enumerating pairs.

1. Texts that share a key form a bucket, and buckets with the same minimum node form a group. Near duplicates share
   many keys, so each text is shuffled to a few groups rather than to every bucket.
2. A group that fits in one block is resolved by a single task.
3. An oversized group (``is_crowded``) comes from shared boilerplate or very many near duplicates. It is hash
   partitioned into blocks, and a common sample is replicated to each. Near duplicates are linked through the sample.
   For all other pairs, prefix filtering produces new, much smaller buckets, which go back to step 1.
4. The remaining members of an oversized group consist almost entirely of its shared text. Those outside the group's
   largest cluster are compared with the whole group in a block nested-loop join.

Buckets are never capped, and the block size does not affect results. Steps 1 to 3 are linear in the group size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Batches, map_batches
from ledgerloom.llm.corpus import materialize_and_cleanup
from ledgerloom.llm.linking import iter_blocks
from ledgerloom.llm.similarity import Similarity
from ledgerloom.scaling.graphs import connected_components, union_all
from ledgerloom.scaling.joins import broadcast_if_small, skew_join

# The sample of an oversized group is about a quarter of a block.
_BLOCKS_PER_SAMPLE = 4
# Each pass shrinks an oversized group's buckets about 30x. Groups still oversized after the last pass go to step 4.
_MOST_PASSES = 6
_ROWS_PER_BATCH = 1000
_MATCH_RESULT_SCHEMA = "group bigint, node bigint, size bigint, label bigint, merged bigint, keys array<bigint>, reach bigint"


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the texts and shingles that a task holds in memory, whichever is reached first."""

    texts: int = 256
    shingles: int = 2**20

    @property
    def load(self) -> str:
        """SQL expression for a text's weight in a block, in shingles. Clamped so that any two texts fit in one block."""
        return f"least(greatest(size, {self.shingles // self.texts}), {self.shingles // 2})"


def build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Convert ``(node, size, keys)`` rows to ``(group, node, size)`` rows. Nodes that share a key share a group."""
    members = sketches.select("node", "size", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(
        F.expr("min(node) AS group"), F.expr("count(*) AS members")
    )
    shared_keys = materialize_and_cleanup(buckets.filter("members > 1").drop("members"))
    return materialize_and_cleanup(
        skew_join(members, shared_keys, ["key"])
        .select("group", "node", "size")
        .distinct()
    )


def find_verified_clusters(
    groups: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``(node, component)`` for each node that is similar to another. ``texts`` has ``(node, keys, text)``."""
    pass_results = []
    for passes_left in reversed(range(_MOST_PASSES)):
        pass_results.append(
            _compare_within_blocks(
                _assign_blocks(groups, block), texts, similarity, refine=passes_left > 0
            )
        )
        candidates = pass_results[-1].filter("size(keys) > 0")
        if candidates.isEmpty():
            break
        groups = build_candidate_groups(candidates)

    components = _compute_components(_extract_edges(union_all(pass_results)))
    unresolved = (
        union_all(pass_results)
        .filter("reach IS NOT NULL")
        .select("group", "node", "size", "reach")
    )
    if unresolved.isEmpty():
        return components
    new_edges = _extract_edges(
        _compare_within_blocks(
            _pair_outlier_blocks(unresolved, components, block),
            texts,
            similarity,
            refine=False,
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else _compute_components(
            new_edges.union(components.filter("node != component"))
        )
    )


def with_cluster_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``class`` column with each node's component, or the node's own id if it has no similar node."""
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("class", F.coalesce("component", "node")).drop("component")


def _assign_blocks(groups: DataFrame, block: BlockSize) -> DataFrame:
    block_counts = groups.groupBy("group").agg(
        F.expr(f"ceil(sum({block.load}) / {block.shingles}) AS blocks")
    )
    members = skew_join(
        groups,
        materialize_and_cleanup(block_counts.filter("blocks > 1")),
        ["group"],
        "left",
    )
    salted = members.withColumn(
        "lot", F.expr(f"pmod(xxhash64(group, node), blocks * {_BLOCKS_PER_SAMPLE})")
    )
    return salted.selectExpr(
        "group",
        "explode(if(lot <=> 0, sequence(0, blocks - 1), array(coalesce(lot % blocks, 0)))) AS block",
        "node",
        "node AS label",
        "blocks IS NOT NULL AS is_crowded",
        "lot <=> 0 AS is_sample",
    )


def _pair_outlier_blocks(
    unresolved: DataFrame, components: DataFrame, block: BlockSize
) -> DataFrame:
    """Pair each block of members outside a group's largest cluster with every block of that group.

    Members whose size rules out a match are filtered out first.
    """
    labelled = with_cluster_id(unresolved, components).withColumnRenamed(
        "class", "label"
    )
    size_bounds = materialize_and_cleanup(
        unresolved.groupBy("group").agg(
            F.expr("min(size) AS smallest"), F.expr("max(reach) AS largest")
        )
    )
    members = skew_join(labelled, size_bounds, ["group"]).filter(
        "reach >= smallest AND size <= largest"
    )
    cluster_loads = members.groupBy("group", "label").agg(
        F.expr(f"sum({block.load}) AS load")
    )
    block_grids = cluster_loads.groupBy("group").agg(
        F.expr("max_by(label, load) AS core"),
        F.expr(f"ceil(sum(load) / {block.shingles}) AS columns"),
        F.expr(f"ceil((sum(load) - max(load)) / {block.shingles}) AS rows"),
    )
    column_blocks = "transform(sequence(0, rows - 1), row -> row * columns + pmod(xxhash64(node), columns))"
    row_blocks = "transform(sequence(0, columns - 1), column -> pmod(xxhash64(node), rows) * columns + column)"
    return skew_join(
        members, materialize_and_cleanup(block_grids.filter("rows > 0")), ["group"]
    ).selectExpr(
        "group",
        f"explode(if(label = core, {column_blocks}, array_union({column_blocks}, {row_blocks}))) AS block",
        "node",
        "label",
        "false AS is_crowded",
        "false AS is_sample",
    )


def _compare_within_blocks(
    members: DataFrame, texts: DataFrame, similarity: Similarity, refine: bool
) -> DataFrame:
    """Compare the texts in each block. Return a row for each member that was relabelled or may need more comparisons."""

    def compare_blocks(batches: Batches) -> Iterator[list[dict]]:
        rows = []
        for block in iter_blocks(batches, similarity):
            if refine and block.members[0].is_crowded:
                candidates = block.leads()
            else:
                candidates = [
                    (None, max_size)
                    for max_size in similarity.largest_partner(
                        block.sizes, block.sizes
                    ).tolist()
                ]
            for member, size, new_label, candidate in zip(
                block.members, block.sizes.tolist(), block.merged_labels(), candidates
            ):
                emit_candidate = member.is_crowded and (
                    member.block == 0 or not member.is_sample
                )
                if emit_candidate or new_label != member.label:
                    row = {
                        "group": member.group,
                        "node": member.node,
                        "size": size,
                        "label": member.label,
                    }
                    rows.append(
                        row
                        | {"merged": new_label}
                        | (
                            dict(zip(("keys", "reach"), candidate))
                            if emit_candidate
                            else {}
                        )
                    )
            if len(rows) > _ROWS_PER_BATCH:
                yield rows
                rows = []
        yield rows

    partitioned = (
        skew_join(members, texts, ["node"])
        .repartition("group", "block")
        .sortWithinPartitions("group", "block")
    )
    return materialize_and_cleanup(
        map_batches(partitioned, compare_blocks, _MATCH_RESULT_SCHEMA)
    )


def _extract_edges(match_results: DataFrame) -> DataFrame:
    return match_results.filter("label != merged").selectExpr(
        "label AS src", "merged AS dst"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize_and_cleanup(connected_components(edges))
