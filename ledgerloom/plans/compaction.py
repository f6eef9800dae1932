"""Compact the small files produced by scheduled loads without changing table contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.scaling.joins import broadcast_if_small, equi_join
from ledgerloom.sources.scratch import materialize, scratch_space
from ledgerloom.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    table: Table,
    symbols: Sequence[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite partitions whose average file size is under half the target and whose data fits in fewer files.

    ``symbols`` optionally limits the tokens considered. Other partitions are untouched. Compacted files can be smaller
    than estimated, so this repeats until no partition qualifies. Safe to rerun after an interruption at any point.
    """
    table.recover()
    partition_columns = list(table.partition_by)
    with scratch_space(table.spark):
        while True:
            file_stats = get_partition_file_stats(table, symbols).withColumn(
                "wanted", F.ceil(F.col("bytes") / target_bytes)
            )
            fragmented_df = materialize(
                file_stats.filter(
                    f"files > wanted AND 2 * bytes < files * {target_bytes}"
                )
            )
            if not (partitions := table.partitions_of(fragmented_df)):
                return
            df = equi_join(
                table.read_partitions(partitions),
                broadcast_if_small(fragmented_df),
                partition_columns,
                null_safe=True,
            )
            table.rewrite(
                df, file_number=F.monotonically_increasing_id() % F.col("wanted")
            )


def get_partition_file_stats(
    table: Table, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the number of non-empty ``files`` in each partition and their total size in ``bytes``."""
    data_files = (
        table.read(symbols)
        .select(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return data_files.groupBy(*table.partition_by).agg(
        F.expr("count(*) AS files"), F.expr("sum(file_size) AS bytes")
    )
