"""Helpers for reading corpus tables, keying rows, materializing results, and dropping or replicating documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.sources.scratch import materialize, create_scratch_dir

ROW_KEY = ["owner", "version"]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def row_key() -> list[Column]:
    """Return a non-null composite key that identifies a document even if ``doc_id`` is null or duplicated.

    ``owner`` sorts documents by id, with nulls last. Rows with the same id and text have the same key.
    """
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [non_null_id.alias("owner"), F.xxhash64("doc_id", "text").alias("version")]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string, keeping the column name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def with_span_ids(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add a ``span`` id shared by a document's overlapping or adjacent ranges, transitively (gaps and islands)."""
    window = Window.partitionBy(*ROW_KEY).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = df.withColumn(
        "opens", F.coalesce(F.col(start_col) > prev_max_end, F.lit(True))
    )
    return flagged.withColumn("span", F.count_if("opens").over(window)).drop("opens")


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame backed by Parquet files in a shared scratch directory that is deleted on exit."""
    scratch_dir = create_scratch_dir(df.sparkSession, "table")
    try:
        df.write.parquet(scratch_dir.path)
        yield df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.remove()


def replicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop documents according to ``plan``, keeping all columns. Documents not in it are unchanged.

    ``plan`` has one row per row key, with the current row count in ``rows`` and the target count in ``copies``.
    """
    changes = materialize_and_cleanup(
        plan.filter("copies != rows").select(*ROW_KEY, "rows", "copies")
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), *row_key())
    selected_docs = keyed_docs.join(
        broadcast_if_small(changes), ROW_KEY, "left"
    ).filter("coalesce(rows, 1) = 1")
    duplicate_keys = changes.filter("rows > 1 AND copies > 0")
    if not duplicate_keys.isEmpty():
        selected_docs = selected_docs.unionByName(
            keyed_docs.join(broadcast_if_small(duplicate_keys), ROW_KEY).dropDuplicates(
                ROW_KEY
            )
        )
    return selected_docs.selectExpr(
        "document", "explode(array_repeat(0, int(coalesce(copies, 1))))"
    ).select("document.*")
