"""Clean fetched rows into the bronze layer, then normalize and deduplicate bronze to one typed row per transaction."""

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import validity
from ledgerloom.functions.calendar import month_label, utc_date
from ledgerloom.operators.registry import filter_registered_tokens
from ledgerloom.scaling.packing import pack_hex_columns, unpack_hex_columns

# The hash comes first because Spark sorts by a short prefix of the first key, and compares whole rows only on a tie.
TRANSACTION_KEY = ("tx_hash", "token")

# Sort order that determines the earliest duplicate of a transaction. Legacy rows without a load timestamp sort first.
ARRIVAL_ORDER = ("loaded_at", "ingest_seq", "page_id", "pos")


def filter_well_formed(df: DataFrame) -> DataFrame:
    """Keep rows whose block number, timestamp and value are valid numbers."""
    return df.filter(validity.is_well_formed())


def filter_malformed(df: DataFrame) -> DataFrame:
    """Return the malformed rows with all their columns, and their validation errors in ``defects``."""
    return df.filter(~validity.is_well_formed()).withColumn(
        "defects", validity.validation_errors()
    )


def drop_methods(
    df: DataFrame, names: Sequence[str] = validity.IGNORED_METHODS
) -> DataFrame:
    """Drop calls to the given methods, by default approvals. Rows and feeds without function signatures are kept."""
    return (
        df.filter(~validity.is_ignored_method(names))
        if "function_name" in df.columns
        else df
    )


def drop_failed(df: DataFrame) -> DataFrame:
    """Drop reverted calls. The receipt status is not checked."""
    return df.filter(~validity.has_failed())


def with_date_columns(df: DataFrame) -> DataFrame:
    """Derive ``date_utc``, ``month`` and ``day_of_month`` in UTC from ``epoch_s``, which may be numeric or a string."""
    date = utc_date(F.col("epoch_s").try_cast("long"))
    return df.withColumns(
        {
            "date_utc": date,
            "month": month_label(date),
            "day_of_month": F.dayofmonth(date),
        }
    )


def collect_extra_fields(df: DataFrame, known_columns: Container[str]) -> DataFrame:
    """Move columns not in ``known_columns`` into the ``extra_fields`` map as strings. Null values are omitted."""
    extra_columns = [name for name in df.columns if name not in known_columns]
    if not extra_columns:
        return df
    values = F.array(
        *(
            F.col(f"`{name.replace('`', '``')}`").cast("string")
            for name in extra_columns
        )
    )
    fields = F.map_filter(
        F.map_from_arrays(F.lit(extra_columns), values),
        lambda _, value: value.isNotNull(),
    )
    retained_columns = [name for name in df.columns if name in known_columns]
    if "extra_fields" in retained_columns:
        retained_columns.remove("extra_fields")
        fields = F.coalesce(
            F.map_zip_with(
                fields, "extra_fields", lambda _, new, old: F.coalesce(new, old)
            ),
            fields,
        )
    return df.select(*retained_columns, fields.alias("extra_fields"))


def project_bronze(df: DataFrame) -> DataFrame:
    """Project onto the bronze schema, which excludes gas, nonce and status.

    Missing columns are filled with nulls, and unknown columns are moved to ``extra_fields``.
    """
    df = collect_extra_fields(df, schemas.BRONZE | schemas.FEED)
    source_columns = set(df.columns)
    return df.selectExpr(
        *(
            name if name in source_columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in schemas.BRONZE.items()
        )
    )


def to_bronze(raw_df: DataFrame) -> DataFrame:
    """Convert fetched rows to bronze: drop malformed, ignored and failed calls, and add the load timestamp.

    Duplicates are kept.
    """
    valid_df = drop_failed(drop_methods(filter_well_formed(raw_df)))
    dated_df = with_date_columns(valid_df).drop("date_utc", "day_of_month")
    return project_bronze(dated_df.withColumn("loaded_at", F.current_timestamp()))


def normalize(bronze: DataFrame) -> DataFrame:
    """Cast and lowercase the columns of well-formed rows, and add an ``arrival`` sort key for deduplication.

    The native coin amount stays a string, as ``native_value``, since no numeric type has enough precision for it.
    """
    source_columns = set(bronze.columns)
    lowercase_columns = (
        "tx_hash",
        "from_addr",
        "to_addr",
        "input",
        "method_id",
        "function_name",
    )
    return bronze.selectExpr(
        "token",
        f"struct({', '.join(name for name in ARRIVAL_ORDER if name in source_columns)}) AS arrival",
        "try_cast(block_number AS BIGINT) AS block_number",
        "block_hash",
        "try_cast(epoch_s AS BIGINT) AS epoch_s",
        "value AS native_value",
        *(f"lower({name}) AS {name}" for name in lowercase_columns),
    )


def dedup_transactions(
    calls: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the earliest row of each normalized transaction, with ``columns`` (default: all) and a count of ``copies``.

    Each task partially aggregates before the shuffle, so heavily duplicated transactions do not cause skew.
    """
    columns = columns or [name for name in calls.columns if name not in TRANSACTION_KEY]
    earliest_row = F.expr(f"min_by(struct({', '.join(columns)}), arrival) AS first")
    deduped_df = calls.groupBy(*TRANSACTION_KEY).agg(
        earliest_row, F.expr("count(*) AS copies")
    )
    return deduped_df.select("token", "tx_hash", "first.*", "copies")


def get_unique_calls(
    bronze: DataFrame, tokens: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one normalized row per well-formed transaction of a registered token. Only requested columns are read."""
    return unpack_hex_columns(
        dedup_transactions(
            pack_hex_columns(
                normalize(filter_well_formed(filter_registered_tokens(bronze, tokens)))
            ),
            columns,
        )
    )
