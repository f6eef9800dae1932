"""Tables stored as plain partitioned directories, with write operations that are safe to retry after a failure."""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerloom import limits
from ledgerloom.scaling.joins import broadcast_if_small, equi_join, prefilter_by_keys
from ledgerloom.scaling.packing import pack_hex_columns, unpack_hex_columns
from ledgerloom.schemas import Schema, to_ddl
from ledgerloom.sources import files
from ledgerloom.sources.scratch import HIGH_COMPRESSION_CODEC

_Reader = DataFrameReader | DataStreamReader

_COMPLETE_MARKER = "_COMPLETE"
_PUBLISHED_MARKER = "_PUBLISHED"
_NUMBERED_MARKER = "_NUMBERED"

# Approximate ratio of in-memory row size to the size of the source Parquet files.
_SIZE_EXPANSION_FACTOR = 8
_MAX_TASKS_FOR_SMALL_WRITE = 32
# Accept up to this many times more output files to avoid shuffling a large write.
_MAX_FILES_FACTOR = 3


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A file-based table with an explicit schema. Supports concurrent readers, but only one writer at a time."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    counts_rewrites: bool = False

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self, tokens: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered by token. The result is empty if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = self._load(self.spark.read)
        return df if tokens is None else df.filter(F.col("token").isin(list(tokens)))

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Read the table as a stream of new files, with at most ``max_files`` per micro-batch."""
        files.make_directory(self.spark, self.path)
        reader = self.spark.readStream
        return self._load(
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        )

    def rewrites(self) -> int:
        """Return the number of writes that may have rewritten existing rows, which a stream would then read again."""
        return len(files.list_directory(self.spark, f"{self.path}/_rewrites"))

    def list_files(self) -> DataFrame:
        """Return the path, size and modification time of each data file without opening it."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return files_df.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )

    def read_files(self, files_df: DataFrame) -> DataFrame:
        """Read a subset of the files returned by ``list_files``, without opening the others."""
        return self.read().filter(
            F.col("_metadata.file_path").isin(
                [row.file_path for row in files_df.collect()]
            )
        )

    def partitions_of(self, df: DataFrame) -> list[Row]:
        """Collect the distinct partition values in ``df``, one row per partition directory."""
        return df.select(*self.partition_by).distinct().collect()

    def is_in(self, partitions: Iterable[Row]) -> Column:
        """Return a predicate that matches rows in the given partitions and allows partition pruning."""
        partition_keys = [
            "/".join(value for value in partition if value is not None)
            for partition in partitions
        ]
        return F.concat_ws("/", *self.partition_by).isin(partition_keys)

    def read_partitions(self, partitions: Iterable[Row]) -> DataFrame:
        """Read only the given partitions."""
        return self.read().filter(self.is_in(partitions))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self.recover()
        # Use a unique attempt ID so this write does not commit files left behind by an interrupted one.
        attempt_id = secrets.randbelow(2**31)
        writer = self._writer(self.grouped(df))
        writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
            "append"
        ).save(self.path)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], predicate: str = "true"
    ) -> None:
        """Idempotently append the rows whose keys are not yet in their partition. Keys must be unique in ``df``.

        ``predicate`` must hold for every row in ``df``. It lets the key lookup skip most of the existing data.
        """
        self.recover()
        if self.exists():
            existing_keys = (
                self.read_partitions(self.partitions_of(df))
                .filter(predicate)
                .select(*keys)
            )
            candidate_keys = prefilter_by_keys(
                existing_keys, df, keys, null_safe=True
            ).distinct()
            df = equi_join(df, candidate_keys, keys, "left_anti", null_safe=True)
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        self.recover()
        self._overwrite(self.grouped(df))

    def replace_from_stored(self, df: DataFrame) -> None:
        """Like ``replace``, for materialized or cached input. Skips the shuffle if it is already well partitioned."""
        self.recover()
        self._overwrite(self._grouped_if_scattered(df))

    def rewrite(self, df: DataFrame, file_number: Column | None = None) -> None:
        """Like ``replace``, for a DataFrame derived from this table.

        Spark overwrites partitions one at a time, so a failure could lose rows that exist nowhere else. The new data
        is therefore staged first, where ``recover`` can find it. Call ``recover`` before reading for a rewrite.
        If ``file_number`` is given, rows with the same partition and file number are written to the same file.
        """
        staging_dir = files.OwnFolder(self.spark, self._staging, "rewrite")
        if file_number is None:
            df.select(*self.schema).write.parquet(
                staging_dir.path, compression=HIGH_COMPRESSION_CODEC
            )
        else:
            numbered_df = df.select(
                *self.schema, file_number.cast("long").alias("file_number")
            )
            numbered_df.write.parquet(
                staging_dir.path, compression=HIGH_COMPRESSION_CODEC
            )
            files.touch(self.spark, f"{staging_dir.path}/{_NUMBERED_MARKER}")
        files.touch(self.spark, f"{staging_dir.path}/{_COMPLETE_MARKER}")
        self._publish(staging_dir.path)
        staging_dir.remove()

    def recover(self) -> None:
        """Publish any rewrite that was fully staged but then interrupted."""
        for name in files.list_directory(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            is_complete = files.exists(self.spark, f"{staging_path}/{_COMPLETE_MARKER}")
            if is_complete and not files.exists(
                self.spark, f"{staging_path}/{_PUBLISHED_MARKER}"
            ):
                self._publish(staging_path)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert new rows and replace existing rows with matching keys. A key must never move between partitions.

        Unless the table is new, ``df`` is evaluated several times, so it should be materialized first.
        """
        self.recover()
        if not self.exists():
            self._overwrite(self.grouped(df))
        elif partitions := self.partitions_of(df):
            upsert_keys = broadcast_if_small(df.select(*keys))
            unchanged_df = equi_join(
                self.read_partitions(partitions),
                upsert_keys,
                keys,
                "left_anti",
                null_safe=True,
            )
            self.rewrite(unchanged_df.unionByName(df.select(*self.schema)))

    def truncate(self, partition: Row) -> None:
        """Delete all rows in a partition, which the dynamic overwrite in ``replace`` cannot do."""
        self._count_rewrite()
        partition_spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            args=partition.asDict(),
            table=self._configured(self.spark.read)
            .option("partitionOverwriteMode", "static")
            .load(self.path),
            nothing=create_empty_df(self.spark, self.schema).drop(*self.partition_by),
        )

    def grouped(self, df: DataFrame) -> DataFrame:
        """Repartition for writing, so that small partitions get one file and large ones are split across tasks."""
        if "file_number" in df.columns:
            keys = [*self.partition_by, "file_number"]
            return df.repartitionByRange(
                max(df.select(*keys).distinct().count(), 1), *keys
            )
        df = df.selectExpr(*self.schema)
        if not self.partition_by:
            return unpack_hex_columns(df)
        if self._tasks_worth(df) > 1:
            return unpack_hex_columns(
                pack_hex_columns(df).hint("rebalance", *self.partition_by)
            )
        # The data fits in one task, but opening files dominates the write time, so parallelize it anyway.
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, _MAX_TASKS_FOR_SMALL_WRITE
        )
        return unpack_hex_columns(df.repartition(num_tasks, *self.partition_by))

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    def _configured(self, reader: _Reader) -> _Reader:
        # Put partition columns last to match partition discovery, so a stream can start on an empty directory.
        columns = [
            name for name in self.schema if name not in self.partition_by
        ] + list(self.partition_by)
        ddl = to_ddl({name: self.schema[name] for name in columns})
        return reader.format(self.format).options(**self.options).schema(ddl)

    def _load(self, reader: _Reader) -> DataFrame:
        # Partition paths do not distinguish empty strings from nulls. A token can be empty but never null.
        column_overrides = (
            {"token": "coalesce(token, '') AS token"}
            if "token" in self.partition_by
            else {}
        )
        return (
            self._configured(reader)
            .load(self.path)
            .selectExpr(*(column_overrides.get(name, name) for name in self.schema))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.selectExpr(*self.schema).write.format(self.format)
        if self.format == "parquet":
            writer = writer.option("compression", HIGH_COMPRESSION_CODEC)
        return writer.options(**self.options).partitionBy(*self.partition_by)

    def _tasks_worth(self, df: DataFrame) -> float:
        return (
            files.estimate_input_bytes(df)
            * _SIZE_EXPANSION_FACTOR
            / limits.get_task_bytes(self.spark)
        )

    def _grouped_if_scattered(self, df: DataFrame) -> DataFrame:
        if not self._lie_well(df):
            return self.grouped(df)
        # The writer would do this sort itself, but on unpacked hex strings, which spill sooner.
        return unpack_hex_columns(
            pack_hex_columns(df.selectExpr(*self.schema)).sortWithinPartitions(
                *self.partition_by
            )
        )

    def _lie_well(self, df: DataFrame) -> bool:
        """Return whether ``df`` is large and can be written without a shuffle and without many small files."""
        if (
            not self.partition_by
            or "file_number" in df.columns
            or (num_tasks := self._tasks_worth(df)) <= 1
        ):
            return False
        files_per_partition = (
            df.select(*self.partition_by, F.spark_partition_id())
            .distinct()
            .groupBy(*self.partition_by)
            .count()
        )
        num_partitions, num_files = files_per_partition.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        return num_files <= _MAX_FILES_FACTOR * (num_partitions + num_tasks)

    def _count_rewrite(self) -> None:
        if self.counts_rewrites and self.exists():
            files.touch(self.spark, f"{self.path}/_rewrites/{self.rewrites() + 1}")

    def _overwrite(self, df: DataFrame) -> None:
        self._count_rewrite()
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _publish(self, staging_path: str) -> None:
        file_number_field = (
            {"file_number": "bigint"}
            if files.exists(self.spark, f"{staging_path}/{_NUMBERED_MARKER}")
            else {}
        )
        df = self.spark.read.schema(
            to_ddl({**self.schema, **file_number_field})
        ).parquet(staging_path)
        self._overwrite(self._grouped_if_scattered(df))
        files.touch(self.spark, f"{staging_path}/{_PUBLISHED_MARKER}")


class SnapshotTable:
    """A small table written as full snapshots. Readers see the latest complete version, never a partial one.

    A long-running writer deletes its own older versions. Versions from previous runs are retained as history.
    """

    VERSIONS_KEPT = 10

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[files.OwnFolder] = []

    def read(self) -> DataFrame:
        """Read the latest complete version, or return an empty DataFrame if there is none."""
        for name in reversed(self._versions()):
            if files.exists(self.spark, f"{self.path}/{name}/{_COMPLETE_MARKER}"):
                return self.spark.read.schema(to_ddl(self.schema)).parquet(
                    f"{self.path}/{name}"
                )
        return create_empty_df(self.spark, self.schema)

    def save(self, df: DataFrame) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        next_version = (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )
        version_dir = files.OwnFolder(self.spark, self.path, f"{next_version:012d}")
        df.select(*self.schema).write.parquet(version_dir.path)
        files.touch(self.spark, f"{version_dir.path}/{_COMPLETE_MARKER}")
        self._written.append(version_dir)
        if len(self._written) > self.VERSIONS_KEPT:
            self._written.pop(0).remove()

    def _versions(self) -> list[str]:
        return [
            name
            for name in files.list_directory(self.spark, self.path)
            if name.partition("-")[0].isdigit()
        ]
