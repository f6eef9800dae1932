"""Helpers for detecting new keys in a micro-batch and applying increments to stored totals exactly once.

The streams avoid ``dropDuplicates``, which shuffles every duplicate of a key to one task and keeps an arbitrary one.
An aggregation combines duplicates before the shuffle and can control which one is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_time``. Spark checkpoints it and reuses it when replaying a batch."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_first_seen_in_batch(condition: str = "true") -> Column:
    """Return a ``batch_time`` aggregate that is true if a key has rows matching ``condition``, all from this batch."""
    batch_time_expr = f"if({condition}, batch_time, NULL)"
    return F.expr(
        f"min({batch_time_expr}) <=> current_timestamp() AND max({batch_time_expr}) <=> current_timestamp()"
    )


def apply_increments(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Add a batch's increments to the stored totals. Each row tracks its last ``batch_id`` so replays are idempotent."""
    measures = [name for name in increments.columns if name not in keys]
    renamed_increments = increments.withColumnsRenamed(
        {name: f"more_{name}" for name in measures}
    )
    should_apply = f"coalesce(batch_id < {batch_id}, true)"
    return totals.join(renamed_increments, list(keys), "full").selectExpr(
        *keys,
        *(
            f"coalesce({name}, 0) + if({should_apply}, coalesce(more_{name}, 0), 0) AS {name}"
            for name in measures
        ),
        f"greatest(batch_id, {batch_id}L) AS batch_id",
    )
