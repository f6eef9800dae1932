"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Every paragraph (line) of at least ``min_words`` words gets MinHash bands tuned for a target recall. Colliding
paragraphs are verified by exact Jaccard similarity and clustered into connected components. A component's paragraphs
are kept in the document with the lowest id and removed from all others.

Paragraph similarity misses passages pasted into the middle of a paragraph or spread across short ones. To catch these,
every run of ``min_words`` words also gets one MinHash value, and identical colliding runs are removed the same way.

Text is split on whitespace, with ASCII letters lowercased, and is never truncated. Null and empty texts are returned
unchanged. Repeats within one document, or between rows with the same id, are not removed. Null ids sort last and count
as one id. Other columns are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import bind_once
from ledgerloom.llm.batches import (
    Batches,
    make_list_array,
    map_batches,
    slices,
    make_struct_array,
)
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
    stored_for_now,
    text_or_empty,
    with_span_ids,
)
from ledgerloom.llm.similarity import Similarity, minhash_bands, tune_bands
from ledgerloom.llm.words import Words, find_run_starts, concat_ranges
from ledgerloom.scaling.graphs import union_all
from ledgerloom.scaling.joins import broadcast_if_small, skew_join

# A span is the half-open byte range [start, end) of a document's text.
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SKETCH_SCHEMA = (
    "owner bigint, version bigint,"
    " paragraphs array<struct<start: int, end: int, digest: binary, size: bigint, keys: array<bigint>>>,"
    " stretches array<struct<start: int, end: int, anchor: bigint, content: bigint>>"
)
_SPANS_PER_LANE = 2000
_SEPARATORS = bytes(range(0x21))


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings. ``recall`` is the probability of detecting a pair at the similarity threshold."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    most_hashes: int = 64

    @property
    def anchor_words(self) -> int:
        """Shingle length for a run's MinHash value (its anchor), chosen to be longer than common boilerplate."""
        return max(self.min_words * 2 // 5, 1)


def find_duplicate_spans(
    docs: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the disjoint spans to remove, as a row key plus ``start`` and ``end`` UTF-8 byte offsets."""
    with stored_for_now(_sketch_passages(docs, config)) as sketches:
        segments = _find_colliding_segments(
            sketches.select(*ROW_KEY, F.inline("stretches"))
        )
        paragraphs = sketches.select(*ROW_KEY, F.inline("paragraphs"))
        # Collapse any number of exact duplicates of a paragraph into a single node.
        distinct_paragraphs = paragraphs.groupBy("digest", "size").agg(
            F.min(F.struct(*_SPAN_COLUMNS)).alias("first"),
            F.expr("count(*) AS copies"),
            F.expr("any_value(keys) AS keys"),
        )
        nodes = materialize_and_cleanup(
            distinct_paragraphs.select(
                "*", "first.*", F.monotonically_increasing_id().alias("node")
            ).drop("first")
        )
        paragraphs = materialize_and_cleanup(
            paragraphs.select(*_SPAN_COLUMNS, "digest")
        )

    groups = build_candidate_groups(nodes)
    candidates = nodes.join(broadcast_if_small(groups), "node", "left_semi").select(
        *_SPAN_COLUMNS, "node", "keys"
    )
    # A segment that is not an exact duplicate may still share some runs with another segment that has the same anchor.
    unresolved_segments = segments.filter("NOT is_later AND NOT all_equal").select(
        *_SPAN_COLUMNS, "anchor", "lanes"
    )
    excerpts = _with_span_text(
        docs, candidates.unionByName(unresolved_segments, allowMissingColumns=True)
    )

    texts = excerpts.filter("node IS NOT NULL").select("node", "keys", "text")
    clusters = find_verified_clusters(
        groups, texts, Similarity(config.shingle_words, config.threshold), block
    )
    duplicate_spans = [
        _find_duplicate_paragraphs(paragraphs, nodes, clusters),
        segments.filter("is_later"),
        _find_duplicate_runs(excerpts.filter("anchor IS NOT NULL"), config.min_words),
    ]
    return materialize_and_cleanup(
        _merge_spans(
            union_all(spans.select(*_SPAN_COLUMNS) for spans in duplicate_spans)
        )
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, removed_passages, removed_words)`` for every row, with the spans removed from the text."""

    def remove_from_batches(batches: Batches) -> Iterator[dict]:
        for batch in slices(batches):
            texts, span_lists = batch["text"].to_pylist(), batch["cuts"].to_pylist()
            results = [
                _remove_text_spans(text, doc_spans) if doc_spans else (text, 0, 0)
                for text, doc_spans in zip(texts, span_lists)
            ]
            yield {"doc_id": batch["doc_id"]} | dict(
                zip(("text", "removed_passages", "removed_words"), zip(*results))
            )

    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_list(array(start, end))) AS cuts")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), *row_key(), F.col("text").cast("string")
    )
    schema = "doc_id bigint, text string, removed_passages bigint, removed_words bigint"
    return map_batches(
        texts.join(broadcast_if_small(spans_by_doc), ROW_KEY, "left"),
        remove_from_batches,
        schema,
    )


def _sketch_passages(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Compute paragraph and run sketches for each document in a single pass over the text."""
    bands, rows_per_band = tune_bands(
        config.threshold, config.recall, config.most_hashes
    )

    def group_by_document(
        words: Words,
        starts: np.ndarray,
        ends: np.ndarray,
        **fields: np.ndarray | pa.Array,
    ) -> pa.Array:
        doc_offsets = words.text_starts[words.text_of(starts)]
        start, end = (
            (offset - doc_offsets).astype(np.int32)
            for offset in (words.starts[starts], words.ends[ends - 1])
        )
        return make_list_array(
            np.searchsorted(starts, words.bounds),
            make_struct_array(start=start, end=end, **fields),
        )

    def sketch_paragraphs(words: Words) -> pa.Array:
        boundaries = np.union1d(
            words.bounds,
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        )
        has_min_words = np.diff(boundaries) >= config.min_words
        starts = boundaries[:-1][has_min_words]
        ends = boundaries[1:][has_min_words]
        keys = minhash_bands(
            *words.shingles(config.shingle_words, starts, ends), bands, rows_per_band
        )
        key_lists = make_list_array(np.arange(len(starts) + 1) * bands, np.ravel(keys))
        return group_by_document(
            words,
            starts,
            ends,
            digest=words.digests(starts, ends),
            size=ends - starts,
            keys=key_lists,
        )

    def sketch_segments(words: Words) -> pa.Array:
        """Merge adjacent runs that share an anchor, as most do, into one segment."""
        windows, window_anchors = words.winnow(config.anchor_words, config.min_words)
        change_points = find_run_starts(window_anchors)
        starts = windows[change_points]
        anchor_starts = window_anchors[change_points]
        ends = (
            starts
            + np.diff(change_points, append=len(window_anchors))
            - 1
            + config.min_words
        )
        anchor = words.span_hashes(anchor_starts, anchor_starts + config.anchor_words)
        content = words.span_hashes(starts, ends)
        return group_by_document(
            words,
            starts,
            ends,
            anchor=anchor.view(np.int64),
            content=content.view(np.int64),
        )

    def sketch_documents(batches: Batches) -> Iterator[dict]:
        for batch in slices(batches):
            words = Words(batch["text"])
            yield {name: batch[name] for name in ROW_KEY} | {
                "paragraphs": sketch_paragraphs(words),
                "stretches": sketch_segments(words),
            }

    return map_batches(
        docs.select(*row_key(), text_or_empty()), sketch_documents, _SKETCH_SCHEMA
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the paragraphs whose cluster also contains a paragraph from a document with a lower id."""
    clustered_nodes = with_cluster_id(nodes, clusters)
    cluster_stats = clustered_nodes.groupBy("class").agg(
        F.expr("min(owner) AS keeper"), F.expr("sum(copies) AS members")
    )
    duplicates = skew_join(
        clustered_nodes.select("digest", "class"),
        materialize_and_cleanup(cluster_stats.filter("members > 1")),
        ["class"],
    )
    return skew_join(
        paragraphs,
        materialize_and_cleanup(duplicates.select("digest", "keeper")),
        ["digest"],
    ).filter("owner > keeper")


def _find_colliding_segments(stretches: DataFrame) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents, with ``is_later`` and per-anchor ``all_equal`` flags."""
    anchor_stats = stretches.groupBy("anchor").agg(
        F.expr("min(owner) < max(owner) AS is_shared"),
        F.expr("min(content) = max(content) AS all_equal"),
        F.expr(f"int(ceil(count(*) / {_SPANS_PER_LANE})) AS lanes"),
    )
    return _flag_later_occurrences(
        skew_join(
            stretches,
            materialize_and_cleanup(anchor_stats.filter("is_shared").drop("is_shared")),
            ["anchor"],
        )
    )


def _flag_later_occurrences(spans: DataFrame) -> DataFrame:
    """Add ``is_later``: whether a document with a lower id has a span with the same anchor and content.

    Each anchor is salted into ``lanes`` buckets, and spans are first compared within their bucket. Only frequent
    anchors have multiple buckets and need a second pass across them.
    """
    salted_window = Window.partitionBy(
        "content", "anchor", F.expr("pmod(version, lanes)")
    )
    flagged = materialize_and_cleanup(
        spans.withColumn(
            "is_later", F.col("owner") > F.min("owner").over(salted_window)
        )
    )
    is_unresolved = F.expr("lanes > 1 AND NOT is_later")
    min_owners = materialize_and_cleanup(
        flagged.filter(is_unresolved)
        .groupBy("content", "anchor")
        .agg(F.expr("min(owner) AS keeper"))
    )
    with_min_owner = skew_join(
        flagged.filter(is_unresolved), min_owners, ["content", "anchor"]
    )
    return flagged.filter(~is_unresolved).unionByName(
        with_min_owner.withColumn("is_later", F.expr("owner > keeper")).drop("keeper")
    )


def _find_duplicate_runs(excerpts: DataFrame, min_words: int) -> DataFrame:
    """Return the runs within non-identical segments that also occur in a document with a lower id."""

    def hash_runs(batches: Batches) -> Iterator[dict]:
        for batch in slices(batches):
            words = Words(batch["text"])
            starts = concat_ranges(words.bounds[:-1], words.counts - min_words + 1)
            text_indices = words.text_of(starts)
            doc_offsets = (words.text_starts[:-1] - batch["start"].to_numpy())[
                text_indices
            ]
            yield {
                name: batch[name].take(text_indices)
                for name in (*ROW_KEY, "anchor", "lanes")
            } | {
                "content": words.span_hashes(starts, starts + min_words).view(np.int64),
                "start": words.starts[starts] - doc_offsets,
                "end": words.ends[starts + min_words - 1] - doc_offsets,
            }

    schema = "owner bigint, version bigint, anchor bigint, lanes int, content bigint, start int, end int"
    run_hashes = map_batches(
        excerpts.select(*_SPAN_COLUMNS, "anchor", "lanes", "text"), hash_runs, schema
    )
    return _flag_later_occurrences(run_hashes).filter("is_later")


def _with_span_text(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's ``text``. Spans are grouped first so that each document is joined only once."""

    def extract_span_texts(content: Column) -> Column:
        def with_text(span: Column) -> Column:
            return span.withField(
                "text",
                F.substring(content, span.start + 1, span.end - span.start).cast(
                    "string"
                ),
            )

        return F.transform("spans", with_text)

    span_struct = F.struct(*(name for name in spans.columns if name not in ROW_KEY))
    doc_keys = broadcast_if_small(
        materialize_and_cleanup(spans.select(*ROW_KEY).distinct())
    )
    texts = (
        docs.select(*row_key(), "text")
        .join(doc_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )
    texts_with_spans = texts.join(
        spans.groupBy(*ROW_KEY).agg(F.collect_list(span_struct).alias("spans")), ROW_KEY
    )
    return materialize_and_cleanup(
        texts_with_spans.select(
            *ROW_KEY,
            F.inline(bind_once(F.col("text").cast("binary"), extract_span_texts)),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    grouped_spans = with_span_ids(spans, "start", "end").groupBy(*ROW_KEY, "span")
    return grouped_spans.agg(
        F.expr("min(start) AS start"), F.expr("max(end) AS end")
    ).drop("span")


def _remove_text_spans(text: str, spans: list[list[int]]) -> tuple[str, int, int]:
    """Return the text without the spans, and the removed passage and word counts. A newline next to a span is preserved."""
    content = text.encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    fragments = [
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    output, pending_whitespace = bytearray(), b""
    for fragment in fragments:
        if stripped := fragment.strip(_SEPARATORS):
            leading, _, trailing = fragment.partition(stripped)
            output += (b"\n" if b"\n" in pending_whitespace + leading else b" ") * bool(
                output
            ) + stripped
            pending_whitespace = trailing
        else:
            pending_whitespace += fragment
    removed_passages = 1 + sum(
        bool(fragment.strip(_SEPARATORS)) for fragment in fragments[1:-1]
    )
    normalized = content.translate(
        bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    )
    return (
        output.decode(),
        removed_passages,
        sum(len(normalized[start:end].split()) for start, end in spans),
    )
