"""Ingestion and data quality queries for the block explorer's feed and API responses."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.operators import audits, cursors, pages, slicing
from ledgerloom.plans import ingest
from ledgerloom.plans.pages import ingest_landing_zone, quarantine_pages
from ledgerloom.scaling.joins import broadcast_if_small
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.lake import Lake, get_landing_table
from ledgerloom.sources.scratch import materialize


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion once from the input cursors and return the rows appended to bronze."""
    inputs, lake = _prepare_lake_with_cursors(spark, folder)
    ingest.ingest(inputs, lake)
    return lake.bronze.read().select(*schemas.BRONZE_FROM_FEED)


def ingest_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion twice and return the log of fetched, dropped and saved row counts and new cursors per token."""
    inputs, lake = _prepare_lake_with_cursors(spark, folder)
    for _ in range(2):
        ingest.ingest(inputs, lake)
    return lake.ingest_log.read().drop("waiting_rows", "logged_at")


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block range and row count the next run would load for each token and load kind."""
    return slicing.slice_extents(
        ingest.plan_load(*_prepare_lake_with_cursors(spark, folder)).slices,
        ["load_kind"],
    )


def cursor_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Advance each token's cursors past one run's slices and return the updated cursor table."""
    inputs, lake = _prepare_lake_with_cursors(spark, folder)
    ingest.store_cursors(lake, ingest.plan_load(inputs, lake))
    return lake.cursors.read()


def ingest_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion until all history is loaded, then count bronze transactions by token and month.

    Blocks before the contract's creation block are excluded from the counts.
    """
    inputs, lake = _prepare_lake_with_cursors(spark, folder)
    ingest.ingest(inputs, lake, catch_up=True)

    token_creation_blocks = broadcast_if_small(
        lake.cursors.read().select("token", "creation_block")
    )
    history = (
        lake.bronze.read()
        .join(token_creation_blocks, "token")
        .filter("try_cast(block_number AS BIGINT) >= creation_block")
    )
    return audits.bronze_contents(history, "month").drop("stored_rows")


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash between the row and cursor writes, rerun, and count bronze rows by token and load kind."""
    inputs, lake = _prepare_lake_with_cursors(spark, folder)
    slices = ingest.plan_load(inputs, lake).slices
    ingest.store_rows(
        slicing.take_slices(slicing.with_block(inputs.feed()), slices), lake
    )
    ingest.ingest(inputs, Lake(spark, lake.root))
    return audits.bronze_contents(lake.bronze.read(), "load_kind")


def ingest_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write explorer responses to the landing zone, parse them into bronze, and return the bronze rows."""
    lake = Lake.temporary(spark)
    landing = get_landing_table(spark, f"{lake.root}/landing")
    landing.append(Inputs(spark, folder).pages())
    ingest_landing_zone(landing.path, lake)
    return lake.bronze.read().select(*schemas.BRONZE_FROM_PAGES)


def creation_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's contract creation block, which is the lower bound for its backfill."""
    inputs = Inputs(spark, folder)
    lookups = inputs.contract_creations(), inputs.creation_txs()
    return cursors.creation_blocks(inputs.tokens(), inputs.cursors(), *lookups)


def block_range_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows for each block range reload request, in whole blocks up to the request's row budget."""
    inputs = Inputs(spark, folder)
    sliced_rows = slicing.block_slices(
        inputs.feed(), inputs.fetch_requests(), ["request_id"]
    )
    return sliced_rows.selectExpr(
        "request_id", "token", "block AS block_number", "ingest_seq", "tx_hash"
    )


def ingest_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count each token's pending feed rows by their position relative to the ingested block range."""
    inputs = Inputs(spark, folder)
    return cursors.ingest_backlog(inputs.feed(), inputs.tokens(), inputs.cursors())


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each token's fetched rows by outcome: malformed, approval, failed or kept."""
    return audits.ingest_audit(Inputs(spark, folder).feed())


def malformed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine feed rows with invalid numeric fields and return their validation errors."""
    lake = Lake.temporary(spark)
    ingest.quarantine_feed(Inputs(spark, folder).feed(), lake)
    return audits.list_defects(lake.rejected_feed_rows.read())


def overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate bronze transactions and the columns on which the duplicates differ."""
    return audits.overlap_conflicts(Inputs(spark, folder).bronze())


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify responses as successful, empty or failed, and quarantine the failures."""
    outcomes = materialize(_load_classified_pages(spark, folder).drop("records"))
    quarantine_pages(outcomes, Lake.temporary(spark))
    return outcomes.select(
        "page_id", "token", "outcome", "record_count", "message", "detail"
    )


def page_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift in explorer records: how often each field is present, and when it was seen."""
    return pages.profile_schema_drift(_load_classified_pages(spark, folder))


def block_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged block ranges that were fetched successfully and the gaps between them."""
    return pages.compute_block_coverage(_load_classified_pages(spark, folder))


def _load_classified_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.classify_pages(Inputs(spark, folder).pages())


def _prepare_lake_with_cursors(spark: SparkSession, folder: str) -> tuple[Inputs, Lake]:
    """Return the inputs and a temporary lake seeded with only the input cursors."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    lake.cursors.save(inputs.cursors())
    return inputs, lake
