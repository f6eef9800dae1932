"""DuckDB reference SQL for the exact (non-approximate) report queries."""

from ledgerloom.queries.decoding_sql import DECODED_TRANSFERS, UNIQUE_CALLS
from ledgerloom.queries.ingestion_sql import APPENDED_ROWS
from ledgerloom.queries.shared_sql import CALENDAR_CTE, JOURNAL_CTE, LEDGER_CTE

MONTHLY_METRICS = f"""
WITH {JOURNAL_CTE}, dated AS (
    SELECT *, min(month) OVER (PARTITION BY token, caller) AS caller_since,
           min(month) OVER (PARTITION BY token, from_addr) AS sender_since,
           min(month) OVER (PARTITION BY token, to_addr) AS receiver_since
    FROM transfers
), months AS (
    SELECT token, month, count(*) AS tx_count, coalesce(sum(value), 0) AS total_volume,
           coalesce(avg(value), 0) AS avg_transfer_size, coalesce(median(value), 0) AS med_transfer_size,
           count(DISTINCT [caller]) AS active_callers, count(DISTINCT [from_addr]) AS active_senders,
           count(DISTINCT [to_addr]) AS active_receivers,
           count(DISTINCT [caller]) FILTER (WHERE caller_since = month) AS new_callers,
           count(DISTINCT [from_addr]) FILTER (WHERE sender_since = month) AS new_senders,
           count(DISTINCT [to_addr]) FILTER (WHERE receiver_since = month) AS new_receivers
    FROM dated GROUP BY token, month
)
SELECT *, CAST(sum(tx_count) OVER so_far AS BIGINT) AS cum_tx_count, sum(total_volume) OVER so_far AS cum_volume,
       CAST(sum(new_callers) OVER so_far AS BIGINT) AS total_unique_callers,
       CAST(sum(new_senders) OVER so_far AS BIGINT) AS total_unique_senders,
       CAST(sum(new_receivers) OVER so_far AS BIGINT) AS total_unique_receivers
FROM months WINDOW so_far AS (PARTITION BY token ORDER BY month)"""

TOKEN_OVERVIEW = f"""
WITH {JOURNAL_CTE}
SELECT token, min(date_utc) AS first_date, max(date_utc) AS last_date, count(*) AS tx_count,
       count(DISTINCT [caller]) AS unique_callers, count(DISTINCT [from_addr]) AS unique_senders,
       count(DISTINCT [to_addr]) AS unique_receivers,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
FROM transfers GROUP BY token"""

TOP_ACTIVE_ADDRESSES = f"""
WITH {JOURNAL_CTE}
SELECT token,
       CAST(row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, address NULLS LAST) AS INTEGER) AS place,
       address, count(*) AS transfer_count
FROM entries GROUP BY token, address QUALIFY place <= 100"""

DAILY_ACTIVITY = f"""
WITH {JOURNAL_CTE}
SELECT token, month, CAST(day(date_utc) AS INTEGER) AS day_of_month, count(*) AS tx_count FROM transfers GROUP BY ALL"""

_DAY_COLUMNS = ", ".join(
    f"count(*) FILTER (WHERE day(date_utc) = {day}) AS day_{day}"
    for day in range(1, 32)
)

ACTIVITY_HEATMAP = f"WITH {JOURNAL_CTE} SELECT token, month, {_DAY_COLUMNS} FROM transfers GROUP BY token, month"

ROLLING_ACTIVITY = f"""
WITH {JOURNAL_CTE}, {CALENDAR_CTE}
SELECT c.token, c.date_utc,
       count(DISTINCT [address]) FILTER (WHERE e.date_utc = c.date_utc) AS active_1d,
       count(DISTINCT [address]) FILTER (WHERE e.date_utc > c.date_utc - 7) AS active_7d,
       count(DISTINCT [address]) FILTER (WHERE e.date_utc > c.date_utc - 30) AS active_30d,
       count(*) FILTER (WHERE side = 'debit') AS tx_count_30d
FROM calendar c LEFT JOIN entries e ON e.token = c.token AND e.date_utc BETWEEN c.date_utc - 29 AND c.date_utc
GROUP BY c.token, c.date_utc"""

COHORT_RETENTION = f"""
WITH {JOURNAL_CTE}, members AS (
    SELECT *, min(date_utc) OVER (PARTITION BY token, address) AS since FROM entries
), counts AS (
    SELECT token, strftime(since, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', since, date_utc) AS INTEGER) AS months_later,
           count(DISTINCT [address]) AS active_addresses
    FROM members GROUP BY ALL
)
SELECT *, first_value(active_addresses) OVER (PARTITION BY token, cohort_month ORDER BY months_later) AS cohort_size,
       active_addresses / cohort_size AS retention
FROM counts"""

DELEGATED_CALLERS = f"""
WITH {JOURNAL_CTE}, signed AS (SELECT *, count(*) OVER (PARTITION BY token, caller) AS total FROM transfers)
SELECT token, caller, count(*) AS delegated_count, count(DISTINCT [from_addr]) AS owners,
       count(DISTINCT [to_addr]) AS receivers, coalesce(sum(value), 0) AS volume,
       min(date_utc) AS first_date, max(date_utc) AS last_date, count(*) / max(total) AS delegated_share
FROM signed WHERE caller <> from_addr GROUP BY token, caller"""

# Reuse each stage's SQL by shadowing its input table with a CTE over the previous stage's output.
WORKFLOW_SUMMARY = f"""
WITH appended AS ({APPENDED_ROWS}), all_bronze AS (
    SELECT * REPLACE (dense_rank() OVER (ORDER BY is_new, ingest_seq) AS ingest_seq)
    FROM (SELECT *, false AS is_new FROM bronze_calls
          UNION ALL BY NAME SELECT * EXCLUDE (month), true AS is_new FROM appended)
), all_calls AS (
    WITH bronze_calls AS (FROM all_bronze) FROM ({UNIQUE_CALLS})
), all_transfers AS (
    WITH bronze_calls AS (FROM all_bronze) FROM ({DECODED_TRANSFERS})
), all_days AS (
    WITH token_transfers AS (SELECT * EXCLUDE (month) FROM all_transfers), {LEDGER_CTE}
    SELECT token, if(next_date = DATE '9999-12-31', wealth_class, NULL) AS last_class FROM ledger
)
SELECT token,
       (SELECT count(*) FROM appended a WHERE a.token = t.token) AS appended_rows,
       (SELECT count(*) FROM all_transfers a WHERE a.token = t.token) AS transfers,
       (SELECT count(*) FROM all_calls a ANTI JOIN all_transfers USING (token, tx_hash) WHERE a.token = t.token)
           AS other_calls,
       (SELECT count(DISTINCT month) FROM all_transfers a WHERE a.token = t.token) AS months,
       (SELECT coalesce(sum(value), 0) FROM all_transfers a WHERE a.token = t.token) AS total_volume,
       (SELECT count(*) FROM all_days a WHERE a.token = t.token) AS ledger_rows,
       (SELECT count(last_class) FROM all_days a WHERE a.token = t.token) AS addresses,
       (SELECT count(*) FROM all_days a WHERE a.token = t.token AND last_class = 'Whale') AS whales,
       (SELECT count(*) FROM all_days a WHERE a.token = t.token AND last_class = 'Retail') AS retail,
       (SELECT count(*) FROM all_days a WHERE a.token = t.token AND last_class = 'Dust') AS dust
FROM tokens t"""
