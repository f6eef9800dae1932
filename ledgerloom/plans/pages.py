"""Ingest explorer responses from the landing zone into bronze, quarantining failed pages and malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import cleaning, pages
from ledgerloom.scaling.actions import cached, run_concurrently
from ledgerloom.sources.lake import Lake, get_landing_table
from ledgerloom.sources.scratch import materialize, scratch_space

LOAD_KIND = "page"
RECORD_KEY = ("page_id", "pos")


def ingest_landing_zone(landing_path: str, lake: Lake) -> None:
    """Ingest all responses in the landing directory, skipping files already processed by an earlier run."""
    landing_table = get_landing_table(lake.spark, landing_path)
    if not landing_table.exists():
        return
    with scratch_space(lake.spark):
        new_files = materialize(
            landing_table.list_files().join(
                lake.finished_files.read(), list(schemas.PROCESSED_FILES), "left_anti"
            )
        )
        store_pages(landing_table.read_files(new_files), lake)
        lake.finished_files.append(new_files.coalesce(1))


def store_pages(raw_pages: DataFrame, lake: Lake) -> None:
    """Append the pages' records to bronze; quarantine failed pages and malformed records.

    Rows that are already stored are skipped, so this is safe to rerun after an interruption at any point.
    """
    exploded_df = pages.explode_pages(pages.classify_pages(raw_pages))
    records = pages.select_page_records(exploded_df)
    bronze_df = cleaning.to_bronze(records.withColumn("load_kind", F.lit(LOAD_KIND)))
    with cached(exploded_df):
        min_page_id, max_page_id = exploded_df.agg(
            F.min("page_id"), F.max("page_id")
        ).first()
        if min_page_id is None:
            return
        page_range_filter = f"page_id BETWEEN {min_page_id} AND {max_page_id}"
        run_concurrently(
            lake.spark,
            lambda: lake.bronze.append_missing(
                bronze_df, RECORD_KEY, page_range_filter
            ),
            lambda: lake.rejected_records.append_missing(
                cleaning.filter_malformed(records), RECORD_KEY, page_range_filter
            ),
            lambda: quarantine_pages(exploded_df, lake),
        )


def quarantine_pages(classified_df: DataFrame, lake: Lake) -> None:
    """Store failed pages with their bodies and block ranges so they can be refetched."""
    lake.rejected_pages.append_missing(
        pages.filter_failed_pages(classified_df), ["page_id"]
    )
