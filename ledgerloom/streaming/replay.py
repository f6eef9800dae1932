"""Replay a stored extract through a stream, to backfill its tables or to test it on known data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.tables import Table


def split_in_order(
    df: DataFrame, order_col: Column, num_splits: int
) -> list[DataFrame]:
    """Split into at most ``num_splits`` consecutive ranges of similar size. ``order_col`` must be a non-null number."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    splits = []
    for boundary in sorted(set(boundaries or [])):
        splits.append(df.filter(order_col <= boundary))
        df = df.filter(order_col > boundary)
    return [*splits, df]


def replay(
    df: DataFrame,
    order_col: Column,
    landing_table: Table,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Append the rows in batches. After each, resume the stream from its checkpoint and process all available data."""
    for batch_df in split_in_order(df, order_col, num_batches):
        landing_table.append(batch_df)
        start_query(landing_table.read_stream()).awaitTermination()
