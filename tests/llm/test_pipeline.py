"""Test the pipeline from documents to token files on a corpus with known cases. The insults are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgerloom.llm.corpus import materialize_and_cleanup
from ledgerloom.llm.token_files import read_tokens
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    apply_random_edits,
    generate_words,
    text,
)

BENCHMARK_ITEM = text(-1, 20)
CLEAN_DOCS = [(i, text(i + 2, 100), "ab"[i % 2]) for i in range(40)]
TOXIC_DOCS = [(100 + i, f"{text(100 + i, 60)} blockhead", "a") for i in range(12)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "a"),
    (201, " ".join(apply_random_edits(generate_words(3, 100), 1, 1)), "b"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [(300, f"{text(300, 50)} {BENCHMARK_ITEM}", "a")]
EDGE_CASE_DOCS = [
    (400, None, None),
    (None, "no id", "b"),
    (401, text(401, 30_000), "b"),
]


@pytest.fixture
def folder(extract):
    tables = {
        "documents": extract.table(
            DOCUMENTS_SCHEMA,
            CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        ),
        "labels": extract.table(
            "doc_id long, toxic int",
            [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[2:]],
        ),
        "benchmark": extract.table("item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{extract.folder}/{name}.parquet")
    return extract.folder


def test_each_filter_drops_only_its_target_documents(spark, extract, folder):
    docs_df = make_documents_df(
        extract,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS,
    )
    columns = docs_df.columns
    for (_, stage), remaining in zip(
        corpus_pipeline.STAGES,
        [DUPLICATE_DOCS + CONTAMINATED_DOCS, CONTAMINATED_DOCS, []],
    ):
        docs_df = materialize_and_cleanup(stage(spark, docs_df, folder))
        assert docs_df.columns == columns
        assert Counter(row[:3] for row in docs_df.collect()) == Counter(
            CLEAN_DOCS + EDGE_CASE_DOCS + remaining
        )


def test_pipeline_writes_source_mix_to_token_files(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter(CLEAN_DOCS[row.doc_id][2] for row in rows) == {"a": 29, "b": 11}
    stored_rows = (
        read_tokens(spark, rows[0].folder)
        .select("doc_id", "start", "n_tokens")
        .collect()
    )
    assert sorted(map(tuple, stored_rows)) == sorted(row[:3] for row in rows)


def test_all_stages_handle_empty_input(spark, extract, folder):
    docs_df = make_documents_df(extract, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_and_cleanup(stage(spark, docs_df, folder))
    assert docs_df.collect() == []
