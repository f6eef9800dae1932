"""DuckDB reference queries for the final state of each streaming sink after all input is processed."""

from ledgerloom.queries import decoding_sql, ingestion_sql, reports_sql, wallets_sql
from ledgerloom.queries.shared_sql import (
    IS_SUCCESSFUL_NON_APPROVAL,
    IS_REGISTERED_TOKEN,
    UTC_DATE,
)

STREAMED_BRONZE = ingestion_sql.BRONZE_FROM_PAGES

STREAMED_TRANSFERS = decoding_sql.DECODED_TRANSFERS

FEED_CURSORS = f"""
WITH {ingestion_sql.FEED_CTE}, loaded AS (SELECT * FROM ingest_cursors WHERE initialized AND max_ingested_block > 0)
SELECT token, coalesce(greatest(max(block), max(max_ingested_block)), 0) AS max_ingested_block,
       coalesce(least(min(block), min(min_ingested_block)), 0) AS min_ingested_block, count(block) AS rows_seen
FROM tokens LEFT JOIN loaded USING (token) LEFT JOIN feed USING (token) GROUP BY token"""

DAILY_FEED_COUNTS = f"""
WITH {ingestion_sql.FEED_CTE}
SELECT token, {UTC_DATE} AS date_utc, count(*) AS fetched, count(DISTINCT lower(tx_hash)) AS transactions
FROM feed WHERE {IS_REGISTERED_TOKEN} AND {IS_SUCCESSFUL_NON_APPROVAL} GROUP BY ALL"""

LIVE_MONTHLY_METRICS = f"""
SELECT token, month, tx_count, total_volume, active_callers, active_senders, active_receivers,
       new_callers, new_senders, new_receivers
FROM ({reports_sql.MONTHLY_METRICS})"""

LIVE_WALLET_STATS = (
    f"SELECT * EXCLUDE (entity_type) FROM ({wallets_sql.LIFETIME_STATS})"
)

LIVE_LEDGER = f"SELECT token, address, date_utc, balance_raw, wealth_class FROM ({wallets_sql.DAILY_LEDGER})"
