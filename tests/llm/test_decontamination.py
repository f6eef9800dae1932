"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from ledgerloom.llm import decontamination
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, generate_words, text

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items):
    def tokenize(content):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (content or "").encode().lower())

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(content)) for item_id, content in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(content)) for doc_id, content in docs):
        hit_positions, matched_items = set(), set()
        for width in range(1, 14):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_items |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_items - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(extract, docs, items):
    result_df = decontamination.find_contamination(
        make_documents_df(extract, docs), extract.table(ITEMS_SCHEMA, items)
    )
    columns = "doc_id", "n_words", "n_hit", "items", "contaminated"
    assert_same_rows(
        result_df.select(*columns).collect(), brute_force_contamination(docs, items)
    )


def test_matches_items_of_varying_length_with_small_vocabulary(extract, as_if_huge):
    rng = random.Random(1)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(length, random_text(length)) for length in range(5, 30)] + [
        (1, "Q"),
        (2, "q é"),
        (3, "a q a"),
        (4, "é é q a"),
    ]
    assert_matches_brute_force(
        extract,
        [
            (doc_id, f"{random_text(doc_id)}q {random_text(doc_id % 7)}")
            for doc_id in range(70)
        ],
        items,
    )


def test_handles_edge_case_rows(extract):
    item_words = generate_words(1, 30)
    overlapping_texts = [
        " ".join(generate_words(start, 40) + item_words[start : start + length])
        for start in range(18)
        for length in (12, 13)
    ]
    long_text = f"{text(2, 40_000)} {' '.join(item_words).upper()}"
    docs = [
        *enumerate(overlapping_texts),
        (50, None),
        (51, ""),
        (None, overlapping_texts[1]),
        (52, long_text),
        (52, long_text),
        (52, "Ünique"),
    ]
    items = [
        (10, " ".join(item_words)),
        *[(9, " ".join(item_words[5:]))] * 2,
        (1, None),
        (2, "?"),
        (None, "Ünique"),
    ]
    assert_matches_brute_force(extract, docs, items)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_input(extract, docs, items):
    assert_matches_brute_force(extract, docs, items)


def test_drops_documents_with_at_least_five_percent_overlap(extract):
    item_text = text(1, 13)
    docs_df = make_documents_df(
        extract,
        [
            (num_words, f"{item_text} {text(2, num_words - 13)}")
            for num_words in (260, 260, 261)
        ],
    )
    clean_df = decontamination.decontaminate(
        docs_df, extract.table(ITEMS_SCHEMA, [(1, item_text)])
    )
    assert clean_df.collect() == docs_df.filter("doc_id = 261").collect()
