"""Predefined corpus queries. Each applies one operator, with production settings, to a full table in a data folder."""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    lm_scoring,
    mixing,
    near_dedup,
    passage_dedup,
    token_files,
    toxicity,
    warc,
)
from ledgerloom.llm.batches import Batches, map_batches
from ledgerloom.llm.corpus import read_table, text_or_empty
from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with its source's size and target."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def plan_mix(docs: DataFrame) -> DataFrame:
    """Run ``mixing.count_sampled_words`` with source weights 5, 2, 1, 5, ... in name order and at most 3x upsampling."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.count_sampled_words(
        sizes, targets, mixing.mix_sources(sizes, targets)
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the SHA-256 of its lowercased text."""
    digest = F.sha2(exact_dedup.lower_ascii(text_or_empty()), 256).alias("text_sha256")
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), carry=[digest]
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report how much was removed."""
    docs = read_table(spark, folder, "documents")
    return passage_dedup.remove_spans(docs, passage_dedup.find_duplicate_spans(docs))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words in each document covered by benchmark 13-grams, and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), its predicted label, and whether it is in the holdout set."""
    score = build_toxicity_model(spark, folder).score_column(spark)
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        "doc_id", F.expr(_HOLDOUT_PREDICATE).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a model on the folder's labelled documents, holding out a quarter for evaluation."""
    labels = read_table(spark, folder, "labels").filter(f"NOT ({_HOLDOUT_PREDICATE})")
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset in the corpus's token files, and the checksum of its token ids as read back."""
    return export_tokens(
        read_table(spark, folder, "documents"), create_scratch_dir(spark, "tokens").path
    )


def export_tokens(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory, and read back ``(doc_id, start, n_tokens, ids_crc32)``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(
        token_files.tokenize(docs, tokenizer_path, EOS_TOKEN_ID), output_dir
    )
    stored = token_files.read_tokens(docs.sparkSession, output_dir)
    return map_batches(
        stored,
        _checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _checksums(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_numpy())
        ]
        yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
            "ids_crc32": checksums
        }


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster (identified by its lowest id), the cluster size and a keep flag."""
    clusters = near_dedup.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length, using weights learned from pages with article markup."""
    pages = read_table(spark, folder, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.learn_weights(pages)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def entropy_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cross-entropy difference between a model of high-quality documents and a model of all."""
    good = (
        read_table(spark, folder, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS is_good")
        .distinct()
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lm_scoring.cross_entropy_difference(
        docs.join(broadcast_if_small(good), "doc_id", "left"), F.col("is_good")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicate payloads as revisit records, and read back record metadata."""
    output_dir = create_scratch_dir(spark, "archives").path
    warc.write_archives(
        warc.chunk_pages(read_table(spark, folder, "pages")), output_dir
    )
    return warc.build_page_records(warc.read_chunks(spark, output_dir))
