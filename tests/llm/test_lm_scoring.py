"""Tests for cross-entropy difference scoring, checked against brute-force leave-one-out n-gram models."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import counting
from ledgerloom.llm.lm_scoring import NgramModel, cross_entropy_difference
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, text


def brute_force_scores(rows, model):
    texts = [(content or "").lower().split() for _, content, _ in rows]
    target_indices = [index for index, row in enumerate(rows) if row[2] == "wanted"]
    word_counts = Counter(word for index in target_indices for word in texts[index])
    vocabulary = {
        word for word, count in word_counts.items() if count >= model.min_count
    }
    texts = [
        ("<s>", *(word if word in vocabulary else "<unk>" for word in words), "</s>")
        for words in texts
    ]

    def cross_entropy(index, corpus_indices):
        train_docs = [texts[i] for i in corpus_indices if i != index]
        tokens = texts[index]
        loss = 0
        orders = range(1, model.order + 1)
        ngram_counts = Counter(
            doc[start : start + n]
            for doc in train_docs
            for n in orders
            for start in range(len(doc) - n + 1)
        )
        total_tokens = sum(len(doc) - 1 for doc in train_docs)
        for end in range(2, len(tokens) + 1):
            probability = (ngram_counts[tokens[end - 1 : end]] + 1) / (
                total_tokens + len(vocabulary) + 2
            )
            for ngram in (tokens[end - n : end] for n in orders[1:] if n <= end):
                probability = (ngram_counts[ngram] + model.strength * probability) / (
                    ngram_counts[ngram[:-1]] + model.strength
                )
            loss -= math.log2(probability)
        return loss / (len(tokens) - 1)

    for index, (doc_id, _, _) in enumerate(rows):
        yield doc_id, len(texts[index]) - 1, cross_entropy(
            index, target_indices
        ), cross_entropy(index, range(len(rows)))


def assert_matches_brute_force(extract, rows, model=NgramModel(), **kwargs):
    is_target = F.col("source") == "wanted"
    scored_rows = cross_entropy_difference(
        make_documents_df(extract, rows), is_target, model, **kwargs
    ).collect()
    assert_same_rows((row[:4] for row in scored_rows), brute_force_scores(rows, model))
    assert all(
        row.score == row.target_entropy - row.background_entropy for row in scored_rows
    )
    return {row.doc_id: row.score for row in scored_rows}


@pytest.mark.parametrize(
    "order, block_bytes, fan_out", [(1, 2**20, 99), (2, 300, 3), (3, 1000, 99)]
)
def test_scores_match_brute_force_across_orders_and_block_sizes(
    extract, monkeypatch, order, block_bytes, fan_out
):
    monkeypatch.setattr(counting, "_MOST_PACKETS_FROM_ONE_BLOCK", fan_out)
    rng = random.Random(order)
    text_by_source = {"wanted": "The cat sat on a mat", "other": "buy buy now a deal"}
    sources = [rng.choice(list(text_by_source)) for _ in range(40)]
    rows = [
        (
            n,
            " ".join([*rng.choices(text_by_source[source].split(), k=n), f"w{n}"]),
            source,
        )
        for n, source in enumerate(sources)
    ]
    rows += [
        (100, text_by_source["wanted"], None),
        (101, text_by_source["other"], None),
    ]
    scores = assert_matches_brute_force(
        extract, rows, NgramModel(order, strength=5.0), block_bytes=block_bytes
    )
    assert scores[100] < 0 < scores[101]


def test_handles_edge_case_rows(extract, as_if_huge):
    rows = [
        (1, None, "wanted"),
        (2, "", None),
        (None, "a b a", "wanted"),
        (3, "a b", "x"),
        (3, "a b", "x"),
    ]
    assert_matches_brute_force(
        extract, [*rows, (4, text(1, 40_000), "wanted")], block_bytes=100_000
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "no target", "x"), (2, "at all", "x")]]
)
def test_handles_input_without_target_documents(extract, rows):
    assert_matches_brute_force(extract, rows)


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**64 - 1, 0, 2**40]])
def test_packing_is_lossless(values):
    assert (
        counting.unpack(counting.pack(np.array(values, np.uint64)))
        .view(np.uint64)
        .tolist()
        == values
    )
