"""Queries for the bronze-to-silver stage: deduplication, calldata decoding, exports and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import signatures, words
from ledgerloom.functions.amounts import exact_sum
from ledgerloom.operators import audits, cleaning, decoding, methods
from ledgerloom.plans import merge, process
from ledgerloom.scaling.actions import run_concurrently
from ledgerloom.scaling.joins import skew_join
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the extract's bronze data and return the stored transfers."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    process.build_silver(inputs.bronze(), inputs.tokens(), lake)
    return lake.transfers.read().select(*schemas.TRANSFERS)


def silver_month_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite silver partitions with rebuilt transfers and return monthly totals with a ``replaced`` flag."""
    lake, rebuilt_df = _prepare_lake_and_decoded_transfers(spark, folder)
    lake.transfers.replace(rebuilt_df)
    replaced_months = (
        rebuilt_df.select("token", "month")
        .distinct()
        .withColumn("replaced", F.lit(True))
    )
    grouped_by_month = lake.transfers.read().groupBy("token", "month")
    monthly_totals = grouped_by_month.agg(
        F.count("*").alias("row_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        exact_sum(F.expr("coalesce(amount_raw, 0)")).alias("total_amount_raw"),
    )
    return replaced_months.join(monthly_totals, ["token", "month"], "right").fillna(
        {"replaced": False}
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rebuilt transfers into silver by transaction and return the table with each row's ``origin``."""
    lake, rebuilt_df = _prepare_lake_and_decoded_transfers(spark, folder)
    origins = merge.upsert_transfers(rebuilt_df, lake)
    merged_df = skew_join(
        merge.with_merge_key(lake.transfers.read()), origins, merge.MERGE_KEY, "left"
    )
    return merged_df.select(*schemas.TRANSFERS, "origin").fillna({"origin": "kept"})


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each token's stored transfers against bronze to show whether a merge is needed."""
    inputs = Inputs(spark, folder)
    decoded_df = process.decoded_transfers(inputs.bronze(), inputs.tokens())
    return audits.reconcile_transfers(inputs.listed_transfers(), decoded_df)


def other_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return non-transfer calls, each with its decoded parameters as JSON."""
    lake = Lake.temporary(spark)
    lake.other_calls.replace(_load_other_calls(spark, folder))
    return lake.other_calls.read()


def supply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amounts minted and burned by direct calls, per token and month."""
    return methods.supply_changes(
        _load_other_calls(spark, folder), Inputs(spark, folder).tokens()
    )


def method_sample_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export one decoded sample call per token and method as CSV, and read it back."""
    lake = Lake.temporary(spark)
    calls = _load_deduplicated_calls(
        spark, folder, "block_number", "method_id", "function_name", "input"
    )
    lake.method_sample.replace(methods.method_sample(calls))
    return lake.method_sample.read()


def transfers_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the transfers of all registered tokens as JSON Lines, and read them back."""
    lake = Lake.temporary(spark)
    process.export_transfers(Inputs(spark, folder).listed_transfers(), lake)
    return lake.transfers_json.read()


def dedup_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first bronze record per transaction, cast and lowercased, with UTC date columns and a copy count."""
    return cleaning.with_date_columns(
        _load_deduplicated_calls(spark, folder)
    ).selectExpr(
        "token",
        "tx_hash",
        "arrival.ingest_seq",
        "copies",
        "block_number",
        "block_hash",
        "epoch_s",
        "from_addr",
        "to_addr",
        "double(native_value) AS value",
        "input",
        "method_id",
        "function_name",
        "date_utc",
        "month",
        "day_of_month",
    )


def signature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every function signature in bronze with its ordered parameter types and names."""
    return decoding.build_signature_catalog(Inputs(spark, folder).bronze())


def call_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every fetched call into one typed argument per parameter, keeping 256-bit integers exact."""
    bronze = Inputs(spark, folder).bronze()
    args = decoding.explode_call_arguments(
        _select_calldata(bronze).distinct(), decoding.get_common_signatures(bronze)
    )
    return decoding.decode_arguments(args).select(
        "ingest_seq", "pos", "param_type", "param_name", "kind", "arg_value"
    )


def call_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the sender, receiver and amount of every fetched call by parameter name, including mints and burns."""
    bronze = Inputs(spark, folder).bronze()
    fields = decoding.extract_fields(
        _select_calldata(bronze).distinct(),
        common=decoding.get_common_signatures(bronze),
    )
    return fields.select(
        "ingest_seq",
        signatures.is_transfer().alias("is_transfer"),
        "decoded_from",
        "decoded_to",
        words.to_digits(F.col("amount_word")).alias("decoded_amount"),
    )


def decode_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count transfers by decode status: successful, truncated, invalid, overflowed or defaulted."""
    inputs = Inputs(spark, folder)
    return methods.decode_status_counts(
        process.decoded_transfers(inputs.bronze(), inputs.tokens())
    )


def transfers_with_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Decode transfers using the extended parameter name aliases, and flag the rows that change as a result."""
    inputs = Inputs(spark, folder)
    calls = _load_deduplicated_calls(spark, folder, *decoding.TRANSFER_COLUMNS)
    common_signatures = decoding.get_common_signatures(inputs.bronze())
    comparison_df = decoding.compare_field_names(
        calls, inputs.tokens(), decoding.EXTENDED_FIELD_NAMES, common_signatures
    )
    return comparison_df.select(
        "token",
        "tx_hash",
        "caller",
        "from_addr",
        "to_addr",
        "value",
        "amount_raw",
        "changed",
    )


def function_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of contract function calls per token and month."""
    return methods.function_distribution(
        _load_deduplicated_calls(spark, folder, "epoch_s", "from_addr", "function_name")
    )


def signature_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the most likely signature for each call that lacks one, to find transfers that would be missed."""
    return methods.recover_signatures(
        _load_deduplicated_calls(spark, folder, "method_id", "function_name")
    )


def _load_deduplicated_calls(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    inputs = Inputs(spark, folder)
    return cleaning.get_unique_calls(inputs.bronze(), inputs.tokens(), columns)


def _load_other_calls(spark: SparkSession, folder: str) -> DataFrame:
    common_signatures = decoding.get_common_signatures(Inputs(spark, folder).bronze())
    return decoding.other_calls(
        _load_deduplicated_calls(spark, folder, *decoding.CALL_COLUMNS),
        common_signatures,
    )


def _select_calldata(bronze: DataFrame) -> DataFrame:
    return bronze.selectExpr(
        "ingest_seq", "lower(function_name) AS function_name", "lower(input) AS input"
    )


def _prepare_lake_and_decoded_transfers(
    spark: SparkSession, folder: str
) -> tuple[Lake, DataFrame]:
    """Return a temporary lake with silver seeded from the extract, and the transfers decoded from the extract's bronze."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    _, rebuilt_df = run_concurrently(
        spark,
        lambda: lake.transfers.append(inputs.transfers()),
        lambda: materialize(
            process.decoded_transfers(inputs.bronze(), inputs.tokens())
        ),
    )
    return lake, rebuilt_df
