"""Tests for exact deduplication by progressive refinement."""

from ledgerloom.llm import exact_dedup
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, text

LONG_TEXT = text(1, 60_000)
ROWS = [
    *enumerate(
        [
            "Abc É",
            "aBC É",
            "abc é",
            "ABC",
            "abc",
            None,
            "",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "A",
        ]
    ),
    (None, "abc"),
    (None, "alone"),
    (20, "twice"),
    (20, "twice"),
    (20, "other"),
]
DUPLICATE_GROUPS = [
    (0, 1),
    (2,),
    (3, 4, None),
    (5, 6),
    (7, 9),
    (8,),
    (None,),
    (20, 20),
    (20,),
]


def expected_rows():
    for group in DUPLICATE_GROUPS:
        keep_id = max((doc_id for doc_id in group if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id in group
        )


def test_distinguishes_texts_at_every_refinement_level(extract):
    assert_same_rows(
        exact_dedup.find_exact_duplicates(make_documents_df(extract, ROWS)).collect(),
        expected_rows(),
    )


def test_saturated_bitmap_does_not_change_results(extract, as_if_huge, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 1)
    duplicate_pairs = [(100 + i, f"pair {i // 2}") for i in range(1000)]
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(extract, ROWS + duplicate_pairs)
    ).filter("coalesce(doc_id, 0) < 100")
    assert_same_rows(result_df.collect(), expected_rows())


def test_supports_case_sensitive_matching(extract):
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(extract, [(1, "a"), (2, "A")]), fold_case=False
    )
    assert [row.kept for row in result_df.collect()] == [True, True]


def test_handles_empty_input(extract):
    assert (
        exact_dedup.find_exact_duplicates(make_documents_df(extract, [])).collect()
        == []
    )
