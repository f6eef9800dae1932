"""Deduplicated, weighted training examples for compact and reproducible model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def to_weighted_examples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns`` with their ``count``, partitioned and sorted by those values only.

    Most wallets have the same feature values as many others, so this greatly shrinks the training set. Spark ML's
    random sampling depends on row position, so the deterministic order keeps a model independent of the input layout.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.groupBy(*columns)
        .count()
        .repartition(num_partitions, *columns)
        .sortWithinPartitions(*columns)
    )
