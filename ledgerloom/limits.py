"""Session configs that select physical execution strategies. They do not affect results."""

import re

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.ledgerloom.broadcastBytes"
PLAIN_EXPORT_BYTES = "spark.ledgerloom.plainExportBytes"
TASK_ROWS = "spark.ledgerloom.taskRows"
WALLET_BUCKETS = "spark.ledgerloom.walletBuckets"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a table that is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(10 * 2**20)))


def get_plain_export_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an export's source files, in bytes, for which the export is left uncompressed."""
    return int(spark.conf.get(PLAIN_EXPORT_BYTES, str(10 * 2**20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task joins or sorts before the key is split as skewed."""
    return int(spark.conf.get(TASK_ROWS, str(250_000)))


def get_wallet_buckets(spark: SparkSession) -> int:
    """Return the bucket count per token in the streaming wallet tables. A batch rewrites only the buckets it changes."""
    return int(spark.conf.get(WALLET_BUCKETS, "16"))


def get_task_bytes(spark: SparkSession) -> int:
    """Return Spark's advisory shuffle partition size in bytes."""
    size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        .strip()
        .lower()
    )
    number, unit_prefix = re.fullmatch(r"(\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit_prefix)
