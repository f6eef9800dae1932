"""Streaming query that decodes bronze calls into silver transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import cleaning, decoding
from ledgerloom.operators.cleaning import TRANSACTION_KEY
from ledgerloom.operators.decoding import STANDARD_FIELD_NAMES, FieldNames
from ledgerloom.operators.registry import filter_registered_tokens
from ledgerloom.plans.process import quarantine_calls
from ledgerloom.scaling.actions import run_concurrently
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.increments import is_first_seen_in_batch, with_batch_time
from ledgerloom.streaming.runner import materialize_batch, start


def deduplicate_transactions(bronze: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each transaction key once, in the batch with its first valid record.

    There is no watermark, because backfilled rows are expected to be late. State therefore grows with the number of
    transactions, but holds only a key and two batch timestamps for each.
    """
    keys = cleaning.normalize(cleaning.filter_well_formed(bronze)).select(
        *TRANSACTION_KEY
    )
    flagged_keys = (
        with_batch_time(keys)
        .groupBy(*TRANSACTION_KEY)
        .agg(is_first_seen_in_batch().alias("is_new"))
    )
    return flagged_keys.filter("is_new").drop("is_new")


def stream_transfers(
    bronze: DataFrame,
    tokens: DataFrame,
    lake: Lake,
    interval: str | None = None,
    names: FieldNames = STANDARD_FIELD_NAMES,
) -> StreamingQuery:
    """Append transfers to silver as their bronze rows arrive, and quarantine rows with malformed numbers.

    Only the first record of a transaction is decoded, so a later duplicate cannot reclassify a call as a transfer.
    """
    # Union the calls and their first-seen keys into one stream so that they share a checkpoint.
    bronze = filter_registered_tokens(bronze, tokens)
    keys = deduplicate_transactions(bronze).select(F.struct("*").alias("new"))
    updates = keys.unionByName(
        bronze.select(F.struct("*").alias("call")), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize_batch(batch_df, lake)
        new_keys, calls = (
            batch_df.filter(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*")
            for struct_col in ("new", "call")
        )

        def write_transfers() -> None:
            new_calls = cleaning.get_unique_calls(
                calls, tokens, decoding.TRANSFER_COLUMNS
            ).join(new_keys, list(TRANSACTION_KEY))
            transfers = decoding.filter_transfers(
                decoding.decode_calls(new_calls, tokens, names)
            )
            lake.transfers.append_missing(materialize(transfers), TRANSACTION_KEY)

        run_concurrently(
            lake.spark, write_transfers, lambda: quarantine_calls(calls, lake)
        )

    return start(updates, write_batch, lake, "transfers", interval)
