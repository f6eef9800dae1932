"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix the sources, and write token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last return full rows of ``docs``, including extra columns. Every stage processes texts
without truncation, treats null text as empty, passes other nulls through, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, mixing, near_dedup, queries, toxicity
from ledgerloom.llm.corpus import read_table, materialize_and_cleanup
from ledgerloom.sources.scratch import create_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the labelled documents. Duplicate rows are kept or dropped together."""
    return toxicity.drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates. Empty texts form one cluster."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.cluster_near_duplicates(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark passages. Duplicate rows are kept or dropped together."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with up to three copies each.

    Duplicate rows count once, and empty texts are dropped.
    """
    return mixing.resample_documents(docs, queries.plan_mix(docs))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a shared scratch directory and return each row's location, checksum and ``folder``."""
    output_dir = create_scratch_dir(spark, "tokens").path
    return queries.export_tokens(docs, output_dir).withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs
