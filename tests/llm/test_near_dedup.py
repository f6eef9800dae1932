"""Tests for near-duplicate clustering, checked against brute-force pairwise alignment."""

import random

import numpy as np
import pytest

from ledgerloom.llm import clustering, near_dedup, similarity
from ledgerloom.llm.clustering import BlockSize
from ledgerloom.llm.words import splitmix64
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    generate_words,
    text,
)


def longest_common_subsequence(left, right):
    lcs_lengths = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for element in left:
        lcs_lengths[1:] = np.maximum.accumulate(
            np.maximum(lcs_lengths[1:], lcs_lengths[:-1] + (right == element))
        )
    return lcs_lengths[-1]


def brute_force_clusters(texts):
    shingles = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
        for words in texts
    ]

    def is_near_duplicate(i, j):
        if not set(shingles[i]) & set(shingles[j]):
            return False
        lcs_length = longest_common_subsequence(shingles[i], shingles[j])
        return 5 * lcs_length >= 4 * (len(shingles[i]) + len(shingles[j]) - lcs_length)

    return brute_force_components(len(texts), is_near_duplicate)


@pytest.fixture(scope="module")
def corpus():
    """Build near duplicates, texts sharing boilerplate, a chain of edits and repetitive texts, with expected clusters."""
    texts = [apply_random_edits(generate_words(1, 120), i % 7, i) for i in range(90)]
    texts += [
        generate_words(2, 60)
        + apply_random_edits(generate_words(100 + i // 2, 5 + i // 2), 1, i)
        for i in range(70)
    ]
    texts.append(generate_words(3, 150))
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 2, step))
    texts += [["again", "and"] * count for count in (1, 2, 10, 11, 30, 36, 60)]
    return texts, brute_force_clusters(texts)


@pytest.mark.parametrize(
    "block, passes",
    [(BlockSize(), 6), (BlockSize(texts=16), 6), (BlockSize(texts=16), 1)],
)
def test_clusters_match_brute_force_across_block_sizes(
    extract, corpus, monkeypatch, block, passes
):
    monkeypatch.setattr(clustering, "_MOST_PASSES", passes)
    texts, expected = corpus
    clusters_df = near_dedup.cluster_near_duplicates(
        make_documents_df(extract, enumerate(map(" ".join, texts))), block=block
    )
    assert [row.class_id for row in clusters_df.orderBy("doc_id").collect()] == expected


def test_handles_edge_case_rows(extract, as_if_huge):
    long_doc_words = generate_words(1, 60_000)
    words = generate_words(2, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " ".join(long_doc_words)),
        (5, " ".join(apply_random_edits(long_doc_words, 300, 1))),
    ]
    rows += [
        (6, " ".join(words)),
        (7, " ".join(words[100:] + words[:100])),
        (None, "\t".join(words).title()),
    ]
    rows += [
        (8, "hi"),
        (8, "hi"),
        (8, "ho"),
        (None, "alone"),
        (9, text(3, 8)),
        (10, text(3, 9)),
    ]
    docs_df = make_documents_df(extract, rows)
    clusters_df = near_dedup.cluster_near_duplicates(docs_df)
    groups = [(1, 2, 3), (4, 5), (6, None), (7,), (8, 8), (8,), (None,), (9, 10)]
    expected = [
        (doc_id, group[0], len(group), doc_id == group[0])
        for group in groups
        for doc_id in group
    ]
    assert_same_rows(
        clusters_df.select("doc_id", "class_id", "class_size", "kept").collect(),
        expected,
    )
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(), [group[:1] for group in groups]
    )


def test_handles_empty_input(extract):
    assert (
        near_dedup.cluster_near_duplicates(make_documents_df(extract, [])).collect()
        == []
    )


@pytest.mark.parametrize("seed", range(12))
def test_banded_alignment_matches_full_alignment(seed):
    rng = random.Random(seed)
    left = [rng.randrange([3, 1000][seed % 2]) for _ in range(rng.randrange(1, 900))]
    right = [element for element in left[rng.randrange(300) :] if rng.random() < 0.9]
    right += [7] * rng.randrange(1, 300)
    lcs_length = int(longest_common_subsequence(left, right))
    assert similarity.has_alignment(np.array(left), np.array(right), lcs_length)
    assert not similarity.has_alignment(np.array(left), np.array(right), lcs_length + 1)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    shingles = splitmix64(np.arange(200))
    variants = [shingles, shingles[:160], np.roll(shingles, 100), np.tile(shingles, 2)]
    offsets = np.cumsum([0, *map(len, variants)])
    original_keys, *variant_keys = similarity.order_minhash(
        np.concatenate(variants), offsets, sketches=500, length=5
    )
    shortened_rate, reordered_rate, doubled_rate = (
        np.mean(keys == original_keys) for keys in variant_keys
    )
    assert shortened_rate == pytest.approx(0.8**5, abs=0.06)
    assert max(reordered_rate, doubled_rate) < 0.12
