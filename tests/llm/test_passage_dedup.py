"""Test passage deduplication against a brute-force comparison of all paragraphs and word n-grams."""

import random

import pytest

from ledgerloom.llm import passage_dedup, similarity
from ledgerloom.llm.clustering import BlockSize
from ledgerloom.llm.passage_dedup import PassageDedupConfig
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    generate_words,
    text,
)


def run_passage_dedup(extract, rows, *config_args):
    docs_df = make_documents_df(extract, rows)
    return passage_dedup.remove_spans(
        docs_df, passage_dedup.find_duplicate_spans(docs_df, *config_args)
    ).collect()


def brute_force_retained_words(texts):
    removed = set()
    first_doc_by_ngram = {}
    paragraphs = []
    for doc_id, content in enumerate(texts):
        words, offset = content.split(), 0
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                removed.update((doc_id, start + i) for i in range(50))
        for line in map(str.split, content.split("\n")):
            if len(line) >= 50:
                shingles = {
                    tuple(line[start : start + 5]) for start in range(len(line) - 4)
                }
                paragraphs.append((doc_id, range(offset, offset + len(line)), shingles))
            offset += len(line)

    def is_near_duplicate(i, j):
        return 5 * len(paragraphs[i][2] & paragraphs[j][2]) >= 4 * len(
            paragraphs[i][2] | paragraphs[j][2]
        )

    for (doc_id, positions, _), component_id in zip(
        paragraphs, brute_force_components(len(paragraphs), is_near_duplicate)
    ):
        removed.update(
            (doc_id, position)
            for position in positions
            if paragraphs[component_id][0] < doc_id
        )
    return [
        [
            word
            for position, word in enumerate(content.split())
            if (doc_id, position) not in removed
        ]
        for doc_id, content in enumerate(texts)
    ]


def test_removed_words_match_brute_force(extract, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_SPANS_PER_LANE", 10)
    rng = random.Random(1)

    def generate_passage():
        shared = apply_random_edits(
            generate_words(rng.randrange(3), 110), rng.randrange(4), rng.randrange(1000)
        )
        words = rng.choice(
            [
                shared,
                shared,
                shared[rng.randrange(70) :],
                generate_words(rng.randrange(9999), 30),
            ]
        )
        return " ".join(words) + rng.choice("\n\n ")

    texts = ["".join(generate_passage() for _ in range(3)) for _ in range(120)]
    actual = sorted(
        run_passage_dedup(
            extract,
            enumerate(texts),
            PassageDedupConfig(recall=0.99999),
            BlockSize(texts=16),
        )
    )
    expected = brute_force_retained_words(texts)
    assert [row.text.split() for row in actual] == expected
    assert [row.removed_words for row in actual] == [
        len(old.split()) - len(new) for old, new in zip(texts, expected)
    ]


def test_handles_edge_case_rows(extract, as_if_huge):
    passage = text(1, 50)
    short_passage = text(2, 49)
    long_passage = text(3, 60_000)
    first_doc = f"{long_passage} {passage} and {passage} or {short_passage}"
    unchanged = [
        (1, first_doc),
        (1, first_doc),
        (2, None),
        (3, ""),
        (4, f" also {short_passage}\n\n"),
    ]
    changed = [
        (5, f"né {passage} fin"),
        (6, f"top\n{passage}\n{passage}\nend"),
        (None, passage),
        (7, f"{long_passage}\ntail"),
    ]
    expected = [
        (5, "né fin", 1, 50),
        (6, "top\nend", 1, 100),
        (None, "", 1, 50),
        (7, "tail", 1, 60_000),
    ]
    assert_same_rows(
        run_passage_dedup(extract, unchanged + changed),
        [(*row, 0, 0) for row in unchanged] + expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_input_without_passages_is_unchanged(extract, rows):
    assert_same_rows(run_passage_dedup(extract, rows), [(*row, 0, 0) for row in rows])


def test_lsh_bands_are_tuned_for_recall():
    assert similarity.tune_bands(0.8, 0.999, 64) == (14, 4)
    with pytest.raises(ValueError):
        similarity.tune_bands(0.1, 0.999, 8)
