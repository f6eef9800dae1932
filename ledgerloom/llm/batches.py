"""Running Python over Arrow batches of bounded size, on executors that need not have this library installed."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources import files
from ledgerloom.sources.scratch import get_checkpoint_dir

# The arrays derived from this much text still fit in a processor's cache.
SLICE_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Supply the Python workers with this library, and give the session small Arrow batches unless it has chosen.

    An executor holds several copies of each batch outside its heap, so Spark's 64 MB would cost it hundreds.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4_000_000)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors' Python workers, once for each application."""
    if spark.sparkContext in _initialized_contexts:
        return
    package = Path(__file__).parent.parent
    if package.is_dir():
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        path = f"{files.OwnFolder(spark, get_checkpoint_dir(spark), package.name).path}.zip"
        files.write_bytes(spark, path, content.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    task: Callable[[Batches], Iterable[dict | list[dict]]],
    columns: str,
) -> DataFrame:
    """``mapInArrow`` for a task that yields each result as a dictionary of columns or as a list of rows."""
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for result in task(batches):
            build = (
                pa.RecordBatch.from_pydict
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )
            yield build(result, schema=arrow_schema)
        release_memory()

    run.__name__ = task.__name__
    return rows.mapInArrow(run, schema)


def release_memory() -> None:
    """Give freed memory back. A worker serves many kinds of task, and its allocators cannot use each other's spare."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text. A longer text comes whole and alone."""
    for batch in batches:
        _, bounds = get_text_buffers(batch[column])
        first = 0
        while first < batch.num_rows:
            last = max(
                first + 1,
                int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1,
            )
            yield batch.slice(first, last - first)
            first = last


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, without a copy, and the bounds between the texts."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """A column of lists, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A column of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
