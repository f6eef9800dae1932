"""Ranks, running totals and medians within groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import limits
from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.scaling.joins import is_broadcastable, skew_join
from ledgerloom.scaling.packing import unpack_hex_columns
from ledgerloom.sources.scratch import materialize

# Histogram bins per doubling of the value, for each successive pass. There are 2^52 doubles between consecutive powers
# of two, so a bin in the last pass holds at most a few thousand distinct values.
_BINS_PER_DOUBLING = (2**8, 2**24, 2**40)


def get_top_k_addresses(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """Return each token's top ``k`` rows by ``order_col``, ranked in ``place``. Ties are broken by address, nulls last.

    Avoids shuffling all of a token's rows to one task. Spark pushes a small limit below the shuffle; a larger limit is
    first applied per address shard. Packed addresses are ranked and returned as strings.
    """

    def top_k_per_group(
        candidates: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col), F.asc_nulls_last("address")
        )
        return candidates.withColumn("place", F.row_number().over(window)).filter(
            f"place <= {k}"
        )

    df, conf = unpack_hex_columns(df), df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        shard = F.pmod(
            F.xxhash64("address"), int(conf.get("spark.sql.shuffle.partitions"))
        )
        df = top_k_per_group(df.withColumn("shard", shard), "token", "shard").drop(
            "shard"
        )
    return top_k_per_group(df, "token")


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_col: ColumnOrName,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add per-group running sums that exclude the current row. ``sums`` maps output columns to input columns.

    ``bucket_col`` must split each group into contiguous ranges of bounded size, numbered ascending in the sort order.
    Rows are sorted only within a bucket; the offset from earlier buckets is computed from per-bucket totals.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*keys, bucket_col)
        .orderBy(order_col)
        .rowsBetween(*preceding_rows)
    )
    group_window = (
        Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(*preceding_rows)
    )

    bucket_totals = df.groupBy(*keys, bucket_col).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    offsets = bucket_totals.select(
        *keys,
        bucket_col,
        *(F.sum(name).over(group_window).alias(f"{name}_offset") for name in sums),
    )
    return (
        df.withColumns(
            {name: F.sum(column).over(bucket_window) for name, column in sums.items()}
        )
        .join(offsets, [*keys, bucket_col])
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, 0) + coalesce({name}_offset, 0)")
                for name in sums
            }
        )
        .drop(*(f"{name}_offset" for name in sums))
    )


def with_range_buckets(df: DataFrame, *order_cols: ColumnOrName) -> DataFrame:
    """Add a ``bucket`` for ``with_exclusive_prefix_sums``, using range partitioning to balance skewed values.

    Range boundaries vary between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("bucket", F.spark_partition_id())
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null doubles, averaging the middle two for an even count.

    Spark's built-in median collects a group's values in one task's memory. This instead locates the median bins with
    a histogram, refines them while any is too large, and sorts only the values in the final bins. The input is scanned
    twice; finer histograms read only the materialized values from the median bins.
    """
    task_rows = limits.task_rows(df.sparkSession)
    values = df.select(*keys, F.col(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    candidates = values.selectExpr("*", "0L AS below", "0L AS above")
    for resolution in _BINS_PER_DOUBLING:
        candidates = candidates.withColumn("cell", _log_bin(resolution))
        median_bins = materialize(_find_median_bins(candidates, keys))
        bin_offsets = median_bins.select(*keys, "cell", "below", "above")
        if not is_broadcastable(median_bins) and resolution == _BINS_PER_DOUBLING[0]:
            # Materialize so that the skew join does not rescan the input to detect hot keys.
            candidates = materialize(candidates)
        candidates = skew_join(
            candidates.drop("below", "above"), bin_offsets, [*keys, "cell"]
        )
        if median_bins.filter(f"size > {task_rows} AND lowest < highest").isEmpty():
            break
        candidates = materialize(candidates)
    median_bins = _find_median_bins(candidates.withColumn("cell", F.col("value")), keys)
    return median_bins.groupBy(*keys).agg(F.avg("cell").alias("median"))


def _log_bin(resolution: int) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``. The smallest positive double is 2^-1074."""
    return F.expr(
        f"if(value = 0, 0D, signum(value) * rint((log2(abs(value)) + 1075) * {resolution}))"
    )


def _find_median_bins(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the one or two bins holding each group's middle values, with value counts ``below`` and ``above`` each.

    Candidates carry these counts from their bin in the previous pass. The group minimum of each count is the number of
    values already discarded on that side.
    """
    group_window = Window.partitionBy(*keys)
    histogram = candidates.groupBy(*keys, "cell").agg(
        F.expr("count(*) AS size"),
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
        F.expr("min(below) AS below"),
        F.expr("min(above) AS above"),
    )
    cumulative_count = F.sum("size").over(
        group_window.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = histogram.withColumns(
        {
            "below": F.min("below").over(group_window)
            + cumulative_count
            - F.col("size"),
            "above": F.min("above").over(group_window)
            + F.sum("size").over(group_window)
            - cumulative_count,
        }
    )
    return with_offsets.filter("abs(below - above) <= size")
