"""Queries that replay input data through a streaming job, restart it halfway, and return the sink's contents."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import schemas
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.lake import Lake, get_landing_table
from ledgerloom.sources.tables import Table
from ledgerloom.streaming import analytics, decoding, ingestion
from ledgerloom.streaming.replay import replay

_StreamingJob = Callable[[DataFrame, DataFrame, Lake], StreamingQuery]


def stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream explorer responses in successive batches and return the bronze rows."""
    lake = Lake.temporary(spark)
    landing = get_landing_table(spark, f"{lake.root}/landing")
    replay(
        Inputs(spark, folder).pages(),
        F.col("page_id"),
        landing,
        lambda pages: ingestion.stream_bronze(pages, lake),
    )
    return lake.bronze.read().select(*schemas.BRONZE_FROM_PAGES)


def stream_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze rows in ingestion order and return the silver transfers."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    _replay_job(
        decoding.stream_transfers,
        inputs.bronze(),
        schemas.BRONZE,
        "ingest_seq",
        inputs,
        lake,
    )
    return lake.transfers.read().select(*schemas.TRANSFERS)


def stream_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed, starting from the input cursors, and return each token's highest and lowest block."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    lake.cursors.save(inputs.cursors())
    _replay_job(
        ingestion.stream_cursors,
        inputs.feed(),
        schemas.FEED,
        "ingest_seq",
        inputs,
        lake,
    )
    return lake.feed_cursors.read()


def stream_forward_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed in event-time order and return daily counts of fetched rows and distinct transactions."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    event_time_expr = "coalesce(try_cast(epoch_s AS BIGINT), 0)"
    _replay_job(
        ingestion.stream_daily_counts,
        inputs.feed(),
        schemas.FEED,
        event_time_expr,
        inputs,
        lake,
    )
    return lake.daily_feed_counts.read().drop("late", "month", "batch_id")


def stream_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transfers out of event-time order and return monthly activity and adoption metrics."""
    lake = _replay_transfers(analytics.stream_monthly_metrics, spark, folder)
    return lake.live_monthly_metrics.read().drop("batch_id")


def stream_wallet_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transfers out of event-time order and return lifetime wallet statistics."""
    return (
        _replay_transfers(analytics.stream_wallet_stats, spark, folder)
        .live_wallet_stats.read()
        .drop("bucket")
    )


def stream_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream transfers out of event-time order and return ledger balances and wealth classes."""
    lake = _replay_transfers(analytics.stream_ledger, spark, folder)
    return lake.live_ledger.read().select(
        "token", "address", "date_utc", "balance_raw", "wealth_class"
    )


def _replay_transfers(job: _StreamingJob, spark: SparkSession, folder: str) -> Lake:
    """Replay transfers in hash order, which is unrelated to event time, so batches include late-arriving data."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    _replay_job(
        job, inputs.transfers(), schemas.TRANSFERS, "hash(tx_hash)", inputs, lake
    )
    return lake


def _replay_job(
    job: _StreamingJob,
    rows: DataFrame,
    schema: schemas.Schema,
    order_expr: str,
    inputs: Inputs,
    lake: Lake,
) -> None:
    landing = Table(lake.spark, f"{lake.root}/landing", schema)
    replay(
        rows,
        F.expr(order_expr),
        landing,
        lambda stream: job(stream, inputs.tokens(), lake),
    )
