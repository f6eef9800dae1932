"""Near-duplicate document detection with Order MinHash, verified by banded alignment.

Two documents are linked if an alignment of their word shingles has a similarity of at least ``threshold`` (see
``Similarity``). When passage order is preserved, this equals their Jaccard similarity. A cluster is a connected
component of the links. With 24 sketches of 5 shingles, a pair at 0.8 is missed with probability about 1 in 14,000.

Text is split on whitespace, with ASCII letters lowercased, and is never truncated. Texts without words, including
nulls, form one cluster. A cluster's id is its lowest ``doc_id``, and is null only if all its ids are null. Rows that
share an id are clustered by their own text. Other columns are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Batches, make_list_array, map_batches, slices
from ledgerloom.llm.clustering import (
    BlockSize,
    build_candidate_groups,
    find_verified_clusters,
    with_cluster_id,
)
from ledgerloom.llm.corpus import (
    ROW_KEY,
    row_key,
    materialize_and_cleanup,
    text_or_empty,
    replicate_documents,
)
from ledgerloom.llm.similarity import Similarity, order_minhash
from ledgerloom.llm.words import Words, counts_to_offsets
from ledgerloom.scaling.joins import broadcast_if_small, skew_join

_FIRST_ROW_EXPR = "min(struct(owner, version, doc_id))"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_sketches: int = 24,
    sketch_length: int = 5,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's cluster (``class_id``), its row count (``class_size``), and whether the row is ``kept``."""
    sketches = materialize_and_cleanup(
        _compute_sketches(docs, shingle_words, num_sketches, sketch_length)
    )
    # Collapse any number of exact duplicates into a single node.
    distinct_docs = sketches.groupBy("digest", "size").agg(
        F.expr(f"{_FIRST_ROW_EXPR} AS first"),
        F.expr("count(*) AS copies"),
        F.expr("any_value(keys) AS keys"),
    )
    nodes = materialize_and_cleanup(
        distinct_docs.select(
            "*", "first.*", F.monotonically_increasing_id().alias("node")
        ).drop("first")
    )

    groups = build_candidate_groups(nodes)
    candidates = materialize_and_cleanup(
        nodes.join(groups, "node", "left_semi").select("node", "keys", *ROW_KEY)
    )
    texts = (
        docs.select(*row_key(), "text")
        .join(broadcast_if_small(candidates), ROW_KEY)
        .drop(*ROW_KEY)
    )
    similarity = Similarity(shingle_words, threshold, in_order=True)
    clusters = find_verified_clusters(
        groups,
        materialize_and_cleanup(texts.dropDuplicates(["node"])),
        similarity,
        block,
    )

    clustered_nodes = with_cluster_id(nodes, clusters)
    cluster_stats = clustered_nodes.groupBy("class").agg(
        F.expr(f"{_FIRST_ROW_EXPR} AS first"), F.expr("sum(copies) AS class_size")
    )
    duplicates = skew_join(
        clustered_nodes.select("digest", "class"),
        materialize_and_cleanup(cluster_stats.filter("class_size > 1")),
        ["class"],
    )
    return skew_join(
        sketches.select("doc_id", *ROW_KEY, "digest"),
        materialize_and_cleanup(duplicates),
        ["digest"],
        "left",
    ).selectExpr(
        "doc_id",
        *ROW_KEY,
        "if(class IS NULL, doc_id, first.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "class IS NULL OR first.owner = owner AND first.version = version AS kept",
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, even if that row has exact duplicates."""
    grouped_duplicates = clusters.filter("class_size > 1").groupBy(*ROW_KEY)
    return replicate_documents(
        docs,
        grouped_duplicates.agg(
            F.expr("count(*) AS rows"), F.expr("int(max(kept)) AS copies")
        ),
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, num_sketches: int, sketch_length: int
) -> DataFrame:
    def sketch_documents(batches: Batches) -> Iterator[dict]:
        for batch in slices(batches):
            words = Words(batch["text"])
            starts = words.bounds[:-1]
            ends = words.bounds[1:]
            has_words = words.counts > 0
            shingles, bounds = words.shingles(
                shingle_words, starts[has_words], ends[has_words]
            )
            keys = order_minhash(shingles, bounds, num_sketches, sketch_length)
            yield {name: batch[name] for name in ("doc_id", *ROW_KEY)} | {
                "digest": words.digests(starts, ends),
                "size": words.counts,
                "keys": make_list_array(
                    counts_to_offsets(has_words * num_sketches), np.ravel(keys)
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), *row_key(), text_or_empty())
    schema = "doc_id bigint, owner bigint, version bigint, digest binary, size bigint, keys array<bigint>"
    return map_batches(texts, sketch_documents, schema)
