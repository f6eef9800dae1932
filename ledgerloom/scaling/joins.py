"""Join helpers that broadcast tables known to be small and otherwise salt hot keys to handle skew."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import limits
from ledgerloom.scaling.actions import cached
from ledgerloom.sources import files
from ledgerloom.sources.scratch import materialize

# Any key outside the 10,000 most frequent holds less than 0.01% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 10_000
# Rows sampled per task-sized shard to estimate key frequencies, giving an error of about 10%.
_SAMPLES_PER_SHARD = 100


def is_broadcastable(df: DataFrame, times: int = 1) -> bool:
    """Return whether the size of the DataFrame's input files, multiplied by ``times``, fits the broadcast threshold.

    The DataFrame must have no more rows than its input files. Filters, aggregations and joins on unique keys are safe.
    """
    return files.estimate_input_bytes(df) * times <= limits.broadcast_bytes(
        df.sparkSession
    )


def broadcast_if_small(
    df: DataFrame, bounded_by: DataFrame | None = None, times: int = 1
) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes the size check. Otherwise Spark picks the join strategy at runtime.

    For a small result derived from large inputs, pass ``bounded_by`` to check that table's size instead. ``df`` must
    have at most ``times`` rows per row of ``bounded_by``, such as a top ten for each token in the registry.
    """
    return (
        F.broadcast(df)
        if is_broadcastable(df if bounded_by is None else bounded_by, times)
        else df
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(on), how)
    aliases = {name: f"right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, rows: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Filter a large ``df`` to the join keys in a small ``rows``, using a broadcast semi join before any shuffle."""
    if is_broadcastable(df) or not is_broadcastable(rows):
        return df
    return equi_join(
        df, F.broadcast(rows.select(*on).distinct()), on, "left_semi", null_safe
    )


class SkewedRows:
    """The skewed side of a join, which may contain hot keys such as an exchange address among senders.

    Joins to lookup tables with one or a few rows per key. A small lookup table is broadcast. For a large one, each hot
    key is salted into roughly task-sized shards, and the matching lookup rows are replicated to every shard.

    Pass only the required columns. Use as a context manager when joining several tables in turn, so that the rows are
    shuffled once and cached.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], null_safe: bool = False):
        self._rows = rows
        self._on = list(on)
        self._null_safe = null_safe
        self._kept: ExitStack | None = None

    def __enter__(self) -> "SkewedRows":
        self._kept = ExitStack()
        return self

    def __exit__(self, *error) -> None:
        self._kept.close()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to a lookup table. Supports inner, left, semi and anti joins."""
        if is_broadcastable(lookup):
            return equi_join(
                self._rows, F.broadcast(lookup), self._on, how, self._null_safe
            )
        lookup = prefilter_by_keys(lookup, self._rows, self._on, self._null_safe)
        replicated = self._with_shard(
            lookup, "explode(sequence(0, coalesce(shards, 1) - 1))"
        )
        return equi_join(
            self._dealt, replicated, [*self._on, "shard"], how, self._null_safe
        ).drop("shard")

    @cached_property
    def _dealt(self) -> DataFrame:
        # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out duplicate rows.
        hashable_cols = (
            f"`{name}`" for name, dtype in self._rows.dtypes if "map<" not in dtype
        )
        salt = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
        salted = self._with_shard(
            self._rows, f"if(shards IS NULL, 0, int(pmod({salt}, shards)))"
        )
        if self._kept is None:
            return salted
        join_keys = [*self._on, "shard"]
        partitioned = salted.repartition(*join_keys).sortWithinPartitions(*join_keys)
        self._kept.enter_context(cached(partitioned))
        return partitioned

    @cached_property
    def _busy_keys(self) -> DataFrame:
        """Estimate the shard count for each hot key. Sampling error affects only load balance, not the join result."""
        task_rows = limits.task_rows(self._rows.sparkSession)
        samples_per_shard = min(task_rows, _SAMPLES_PER_SHARD)
        grouped_sample = (
            self._rows.select(*self._on)
            .sample(samples_per_shard / task_rows, seed=0)
            .groupBy(*self._on)
        )
        shard_counts = grouped_sample.agg(
            F.expr(f"int(ceil(count(*) / {samples_per_shard})) AS shards")
        )
        return materialize(
            shard_counts.filter("shards > 1")
            .orderBy(F.desc("shards"))
            .limit(_MAX_SALTED_KEYS)
        )

    def _with_shard(self, rows: DataFrame, shard_expr: str) -> DataFrame:
        with_shard_counts = equi_join(
            rows, F.broadcast(self._busy_keys), self._on, "left", self._null_safe
        )
        return with_shard_counts.withColumn("shard", F.expr(shard_expr)).drop("shards")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table of any size. See ``SkewedRows``."""
    return SkewedRows(rows, on, null_safe).join(lookup, how)


def anti_join_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join ``rows`` against ``keys`` with minimal shuffling of wide rows. ``rows`` may be scanned twice.

    When the keys are too large to broadcast, their hashes often still fit. Only rows with a matching hash are then
    shuffled for the exact join.
    """
    key_hash = F.hash(*on).alias("key_hash")
    if is_broadcastable(keys) or not is_broadcastable(
        hashes := materialize(keys.select(key_hash).distinct())
    ):
        return skew_join(rows, keys, on, "left_anti")
    unmatched, possible_matches = (
        rows.select("*", key_hash)
        .join(F.broadcast(hashes), "key_hash", how)
        .drop("key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(skew_join(possible_matches, keys, on, "left_anti"))
