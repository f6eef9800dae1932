"""Tests for exactly-once results when a stream fails after writing a batch but before committing its checkpoint."""

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerloom import limits, schemas
from ledgerloom.queries import streams_sql
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.tables import Table
from ledgerloom.streaming import analytics, decoding, ingestion, runner
from ledgerloom.streaming.replay import split_in_order
from tests import awkward
from tests.building import make_call, configured, list_data_files, token, make_transfer
from tests.comparing import assert_same_rows, connect_duckdb


def stream_bronze(pages, _tokens, lake):
    return ingestion.stream_bronze(pages, lake)


class StreamCase(NamedTuple):
    """A streaming job with its source, sink table, SQL for the expected final result, and input arrival order."""

    job: Callable
    source: str
    table: str
    statement: str
    order: str = "hash(tx_hash)"


EVENT_TIME_ORDER = "coalesce(try_cast(epoch_s AS BIGINT), 0)"
SOURCE_SCHEMAS = {
    "pages": schemas.PAGES,
    "feed": schemas.FEED,
    "bronze": schemas.BRONZE,
    "transfers": schemas.TRANSFERS,
}
STREAM_CASES = [
    StreamCase(
        stream_bronze, "pages", "bronze", streams_sql.STREAMED_BRONZE, "page_id"
    ),
    StreamCase(
        ingestion.stream_cursors, "feed", "feed_cursors", streams_sql.FEED_CURSORS
    ),
    StreamCase(
        ingestion.stream_daily_counts,
        "feed",
        "daily_feed_counts",
        streams_sql.DAILY_FEED_COUNTS,
        EVENT_TIME_ORDER,
    ),
    StreamCase(
        decoding.stream_transfers,
        "bronze",
        "transfers",
        streams_sql.STREAMED_TRANSFERS,
        "ingest_seq",
    ),
    StreamCase(
        analytics.stream_monthly_metrics,
        "transfers",
        "live_monthly_metrics",
        streams_sql.LIVE_MONTHLY_METRICS,
    ),
    StreamCase(
        analytics.stream_wallet_stats,
        "transfers",
        "live_wallet_stats",
        streams_sql.LIVE_WALLET_STATS,
    ),
    StreamCase(
        analytics.stream_ledger, "transfers", "live_ledger", streams_sql.LIVE_LEDGER
    ),
]


def start_and_fail(stream_df, write_batch, *args):
    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("stopped after storing")

    return runner.start(stream_df, write_then_fail, *args)


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.table)
def test_batch_replay_is_idempotent(spark, extract, lake, monkeypatch, stream):
    job, source, table, expected_sql, order = stream
    awkward.write_random_inputs(extract, seed=1)
    landing_table = Table(spark, f"{lake.root}/landing", SOURCE_SCHEMAS[source])
    first_batch_df, second_batch_df = split_in_order(
        getattr(extract, source)(), F.expr(order), 2
    )

    def run_stream():
        job(landing_table.read_stream(), extract.tokens(), lake).awaitTermination()

    landing_table.append(first_batch_df)
    run_stream()
    landing_table.append(second_batch_df)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after storing"
    ):
        for module in (analytics, decoding, ingestion):
            patch.setattr(module, "start", start_and_fail)
        run_stream()
    run_stream()

    with connect_duckdb(extract.folder) as connection:
        expected = connection.sql(expected_sql)
        assert_same_rows(
            getattr(lake, table).read().select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_daily_counts_evict_state_for_old_days(spark, extract, lake):
    landing_table = Table(spark, f"{lake.root}/landing", schemas.FEED)
    days = ["1970-01-01", "2024-01-01", "2024-02-01"]
    for day in days:
        landing_table.append(
            extract.table(
                schemas.FEED,
                [make_call(day=day, tx_hash=f"0x{n % 10}") for n in range(15)],
            )
        )
    tokens_df = extract.table(schemas.TOKENS, [token()])
    query = ingestion.stream_daily_counts(
        landing_table.read_stream(max_files=1), tokens_df, lake
    )
    query.awaitTermination()

    counts_df = lake.daily_feed_counts.read().selectExpr(
        "string(date_utc)", "fetched", "transactions"
    )
    assert_same_rows(counts_df.collect(), [(day, 15, 10) for day in days])
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [10]


def test_lagging_token_rows_are_counted_as_late_and_quarantined(spark, extract, lake):
    landing_table = Table(spark, f"{lake.root}/landing", schemas.FEED)
    late_rows = [make_call(day="2024-01-03", token="BBB") for _ in range(3)]
    tokens_df = extract.table(schemas.TOKENS, [token(), token("BBB")])
    for rows in (
        [make_call(day="2024-01-15")],
        [*late_rows, make_call(day="2024-01-15")],
    ):
        landing_table.append(extract.table(schemas.FEED, rows))
        ingestion.stream_daily_counts(
            landing_table.read_stream(), tokens_df, lake
        ).awaitTermination()

    counts_df = lake.daily_feed_counts.read().select(
        "token", "fetched", "transactions", "late"
    )
    assert_same_rows(counts_df.collect(), [("AAA", 2, 2, 0), ("BBB", 3, 0, 3)])
    assert {row.tx_hash for row in lake.late_feed_rows.read().collect()} == {
        row["tx_hash"] for row in late_rows
    }


@pytest.mark.parametrize(
    "job, table",
    [
        (analytics.stream_wallet_stats, "live_wallet_stats"),
        (analytics.stream_ledger, "live_ledger"),
    ],
)
def test_single_transfer_batch_rewrites_at_most_two_buckets(
    spark, extract, lake, job, table
):
    def process_batch(rows):
        lake.transfers.append(extract.table(schemas.SILVER_TRANSFERS, rows))
        job(
            lake.transfers.read_stream(), extract.table(schemas.TOKENS, [token()]), lake
        ).awaitTermination()
        return list_data_files(getattr(lake, table).path)

    files_before = process_batch(
        [
            make_transfer("2024-01-01", "mint", f"wallet {number}", 1)
            for number in range(200)
        ]
    )
    files_after = process_batch(
        [make_transfer("2023-12-01", "wallet 1", "wallet 2", 1)]
    )
    assert len(files_before) == 16 and len(files_before - files_after) in (1, 2)
    with configured(spark, {limits.WALLET_BUCKETS: "32"}), pytest.raises(
        runner.StaleCheckpointError, match="buckets"
    ):
        process_batch([])


def test_transfer_stream_state_stores_only_keys_and_timestamps(
    spark, extract, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.bronze.append(extract.table(schemas.BRONZE, [make_call()]))
    tokens_df = extract.table(schemas.TOKENS, [token()])
    decoding.stream_transfers(
        lake.bronze.read_stream(), tokens_df, lake
    ).awaitTermination()
    state_df = spark.read.format("statestore").load(lake.checkpoint("transfers"))
    assert state_df.select("key.*").columns == ["tx_hash", "token"]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}
