"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import Extract

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "owner version size rows copies score digest node keys document length beginning start end block shard shards"
    " payload record_id is_target kept content part count"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate pseudorandom words that share no 5-gram with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(["ba", "ne", "ki", "ró", "tu", "wa", "she", "lem"], k=3))
        for _ in range(count)
    ]


def text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1])] = [
            f"x{rng.randrange(3)}"
        ] * rng.choice([0, 1, 1])
    return words


def make_documents_df(extract: Extract, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(extract.table(DOCUMENTS_SCHEMA, rows))


def pages(extract: Extract, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(extract.table(PAGES_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns and repartition, so operators are tested with name collisions and multiple partitions."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).repartition(3)


def brute_force_components(num_nodes: int, has_edge) -> list[int]:
    """Return the smallest node index in each node's connected component by comparing all pairs."""
    component_ids = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if component_ids[i] != component_ids[j] and has_edge(i, j):
                low, high = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    low if component_id == high else component_id
                    for component_id in component_ids
                ]
    return component_ids
