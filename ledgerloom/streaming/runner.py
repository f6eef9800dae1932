"""Helpers for starting streaming queries that write to the lake."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources import files
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize, scratch_space


class StaleCheckpointError(RuntimeError):
    """Raised when resuming a stream from its checkpoint would write incorrect results."""


def start(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    interval: str | None = None,
    get_invariants: Callable[[], Mapping[str, int]] = dict,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to ``write_batch``, checkpointing in the lake under ``name``.

    With an ``interval`` such as "1 minute" the stream runs until it is stopped. Without one it processes the available
    data and terminates. Spark can replay the last batch on restart, so ``write_batch`` must be idempotent.

    ``get_invariants`` returns counts that the checkpoint depends on. If one changes, the stream fails with
    ``StaleCheckpointError``.
    """
    _validate_checkpoint_invariants(lake, name, get_invariants())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _validate_checkpoint_invariants(lake, name, get_invariants())
        with scratch_space(lake.spark):
            write_batch(batch_df, batch_id)

    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", lake.checkpoint(name)
    )
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).foreachBatch(process_batch).start()


def materialize_batch(batch_df: DataFrame, lake: Lake) -> DataFrame:
    """Materialize a stateful micro-batch so that reusing it does not re-execute the stateful operators.

    It is read back in the lake's session, because Spark disables adaptive execution in a stateful stream's session.
    """
    return materialize(batch_df, lake.spark)


def _validate_checkpoint_invariants(
    lake: Lake, name: str, invariants: Mapping[str, int]
) -> None:
    for invariant, value in invariants.items():
        marker_dir = f"{lake.checkpoint(name)}/premises/{invariant.replace(' ', '_')}"
        if not (saved_values := files.list_directory(lake.spark, marker_dir)):
            files.touch(lake.spark, f"{marker_dir}/{value}")
        elif saved_values != [str(value)]:
            raise StaleCheckpointError(
                f"The number of {invariant} went from {saved_values[0]} to {value} since the {name} stream began, so it would"
                f" count rows twice. To build it afresh, remove {lake.checkpoint(name)} and the stream's live table."
            )
