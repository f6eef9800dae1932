"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import OwnFolder

# Unlike Spark's default codec, zstd halves the size of hashes and addresses, which dominate transaction tables.
HIGH_COMPRESSION_CODEC = "zstd"

_active_scratch_dir: ContextVar[OwnFolder | None] = ContextVar(
    "scratch_space", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> OwnFolder:
    """Return a new temp directory under the active scratch space, or under the checkpoint directory if there is none."""
    active_dir = _active_scratch_dir.get()
    return OwnFolder(
        spark, active_dir.path if active_dir else get_checkpoint_dir(spark), label
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables created within the context in one directory, and delete it on exit."""
    scratch_dir = create_scratch_dir(spark, "scratch")
    reset_token = _active_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _active_scratch_dir.reset(reset_token)
        scratch_dir.remove()


def materialize(
    df: DataFrame, session: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, optionally in another session.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, the result has size statistics for
    broadcast join decisions and supports column pruning. Set ``dense`` to use higher compression, which saves
    space but is slightly slower.
    """
    spark = session or df.sparkSession
    path = create_scratch_dir(spark, "table").path
    df.write.parquet(path, compression=HIGH_COMPRESSION_CODEC if dense else None)
    return spark.read.schema(df.schema).parquet(path)
