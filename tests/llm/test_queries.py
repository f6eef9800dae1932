"""Test the predefined corpus queries on the sample tables."""

import re
from collections import Counter
from html import unescape

import pytest

from ledgerloom.llm import queries, queries_sql
from tests.comparing import assert_matches_sql, fetch_sql_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    assert_matches_sql(query(spark, sample_folder), sample_folder, statement)


def test_source_mix_meets_per_source_targets(spark, sample_folder):
    rows = queries.source_mix(spark, sample_folder).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source_size, row.target] += row.taken
    assert all(
        abs(word_count - target) <= 0.5
        for (_, target), word_count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_page_texts_extracts_article_text(spark, sample_folder):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(html)
        for page_id, html in fetch_sql_rows(
            sample_folder, "SELECT page_id, html FROM pages"
        )
    }
    rows = queries.page_texts(spark, sample_folder).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_toxicity_meets_f1_threshold_on_held_out_labels(spark, sample_folder):
    labels = dict(fetch_sql_rows(sample_folder, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, sample_folder).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_high_quality_documents_have_lower_entropy_differences(spark, sample_folder):
    scores = dict(
        queries.entropy_differences(spark, sample_folder)
        .select("doc_id", "score")
        .collect()
    )
    labels = fetch_sql_rows(sample_folder, "SELECT doc_id, quality FROM labels")
    good_scores, poor_scores = (
        [scores[doc_id] for doc_id, quality in labels if quality == label]
        for label in (1, 0)
    )
    assert (
        sum(good < poor for good in good_scores for poor in poor_scores)
        / len(good_scores)
        / len(poor_scores)
        >= 0.75
    )
