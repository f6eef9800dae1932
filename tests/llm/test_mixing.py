"""Tests for source mixing with a low-discrepancy schedule."""

from collections import Counter

import pytest

from ledgerloom.llm import mixing
from tests.building import configured
from tests.llm.texts import make_documents_df, text

WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_quota_of_small_source_by_weight(extract):
    rows = [
        (1, text(1, 10), "B"),
        (2, text(2, 100), "a"),
        (3, text(3, 790), "é"),
        (4, text(4, 100), None),
    ]
    sizes_df = mixing.compute_document_sizes(
        make_documents_df(extract, [*rows, (5, None, "z")])
    )
    weights_df = mixing.assign_cyclic_weights(sizes_df, [5, 2, 1])
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "z": 1, "é": 5, None: 2}
    targets = dict(
        mixing.compute_source_targets(sizes_df, weights_df)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 30, "z": 0, "a": 970 * 2 / 9, "é": 970 * 5 / 9, None: 970 * 2 / 9}
    )


def test_every_stream_prefix_matches_target_mix(spark, extract):
    rows = [
        (doc_id, text(doc_id, 1 + doc_id % 40), "abbccc"[doc_id % 6])
        for doc_id in range(300)
    ]
    sizes_df = mixing.compute_document_sizes(
        make_documents_df(extract, [*rows, (300, text(0, 500), "unweighted")])
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, extract.table(WEIGHTS_SCHEMA, [("a", 4.0), ("b", 5.0), ("c", 1.0)])
    )
    stream = sorted(mixing.mix_sources(sizes_df, targets_df, block_words=16).collect())

    block_sizes, usage_counts = Counter(), Counter()
    for segment in stream:
        assert segment.position == block_sizes[segment.slot, segment.source]
        block_sizes[segment.slot, segment.source] += segment.words
        usage_counts.update(
            (segment.doc_id, segment.epoch, segment.first_word + offset)
            for offset in range(segment.words)
        )
    assert (
        max(usage_counts.values()) == 1
        and max(epoch for _, epoch, _ in usage_counts) == 2
    )
    assert sum(num_words != 16 for num_words in block_sizes.values()) <= 3

    source_counts = Counter()
    for _, source in block_sizes:
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - share * source_counts.total()) < 4
            for name, share in zip("abc", (0.4, 0.5, 0.1))
        )

    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            sorted(mixing.mix_sources(sizes_df, targets_df, block_words=16).collect())
            == stream
        )
    assert (
        sorted(
            mixing.mix_sources(sizes_df, targets_df, block_words=16, seed=1).collect()
        )
        != stream
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_rows(extract, as_if_huge, is_empty):
    long_text = text(1, 50_000)
    rows = [
        (1, None, "a"),
        (2, " \t", None),
        (None, "x y\vz", None),
        (3, long_text, "a"),
        (3, long_text, "b"),
    ]
    docs_df = make_documents_df(extract, [] if is_empty else rows)
    sizes_df = mixing.compute_document_sizes(docs_df)
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [1])
    )
    sampled_counts_df = mixing.count_sampled_words(
        sizes_df, targets_df, mixing.mix_sources(sizes_df, targets_df)
    )
    expected = (
        {} if is_empty else {1: (0, 0), 2: (0, 0), None: (2, 6), 3: (50_000, 49_996)}
    )
    assert {
        row.doc_id: (row.size, row.taken) for row in sampled_counts_df.collect()
    } == expected
    resampled_df = mixing.resample_documents(docs_df, sampled_counts_df)
    assert resampled_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == (
        {} if is_empty else {None: 3, 3: 1}
    )
