"""DuckDB reference SQL for the ingestion queries."""

from ledgerloom.queries.shared_sql import (
    IS_SUCCESSFUL_NON_APPROVAL,
    IS_REGISTERED_TOKEN,
    METHOD_NAME,
    UTC_MONTH,
    IS_WELL_FORMED,
)

FEED_CTE = f"feed AS (SELECT *, TRY_CAST(block_number AS BIGINT) AS block FROM raw_transactions WHERE {IS_WELL_FORMED})"

_CREATION_CTE = """
answers AS (
    SELECT lower(contract_address) AS address, TRY_CAST(lower(block_hex) AS BIGINT) AS block
    FROM contract_creations c JOIN creation_txs t ON lower(c.tx_hash) = lower(t.tx_hash)
    WHERE regexp_full_match(lower(block_hex), '0x[0-9a-f]{1,15}')
), clues AS (
    SELECT token, lower(t.address) AS address,
           (SELECT creation_block FROM ingest_cursors c WHERE c.token = t.token AND creation_block > 0) AS remembered,
           (SELECT min(block) FROM answers a WHERE a.address = lower(t.address) AND block > 0) AS found
    FROM tokens t
), creation AS (
    SELECT token, address, coalesce(remembered, found, 0) AS creation_block,
           CASE WHEN remembered IS NOT NULL THEN 'cursor' WHEN found IS NOT NULL THEN 'lookup' ELSE 'unknown' END
               AS source
    FROM clues
)"""

_PENDING_ROWS_CTE = f"""{FEED_CTE}, {_CREATION_CTE}, state AS (
    SELECT token, creation.creation_block, coalesce(initialized, false) AS started, history_status,
           max_ingested_block, min_ingested_block
    FROM creation LEFT JOIN ingest_cursors USING (token)
), waiting AS (
    SELECT *, 'init' AS load_kind, -block AS turn, 10000 AS budget FROM feed JOIN state USING (token) WHERE NOT started
    UNION ALL
    SELECT *, 'inc', block, 100000 FROM feed JOIN state USING (token) WHERE started AND block > max_ingested_block
    UNION ALL
    SELECT *, 'bf', -block, 100000 FROM feed JOIN state USING (token)
    WHERE started AND history_status <> 'filled' AND block < min_ingested_block AND block >= creation_block
)"""

_SLICED_ROWS_CTE = f"""{_PENDING_ROWS_CTE}, sliced AS (
    SELECT * FROM waiting QUALIFY rank() OVER (PARTITION BY token, load_kind ORDER BY turn) <= budget
)"""

CREATION_BLOCKS = f"WITH {_CREATION_CTE} SELECT * FROM creation"

APPENDED_ROWS = f"""
WITH {_SLICED_ROWS_CTE}
SELECT ingest_seq, token, tx_hash, block_number, block_hash, epoch_s, from_addr, to_addr, value, input, method_id,
       function_name, {UTC_MONTH} AS month, load_kind
FROM sliced WHERE {IS_SUCCESSFUL_NON_APPROVAL}"""

PLANNED_SLICES = f"""
WITH {_SLICED_ROWS_CTE}
SELECT token, load_kind, min(block) AS first_block, max(block) AS last_block, count(*) AS row_count
FROM sliced GROUP BY ALL"""

ADVANCED_CURSORS = f"""
WITH {_SLICED_ROWS_CTE}, measured AS (
    SELECT token, load_kind, min(block) AS low, max(block) AS high, count(*) AS n FROM sliced GROUP BY ALL
), known AS (
    SELECT s.*, inc.high, coalesce(bf.low, min_ingested_block) AS low, bf.low <= nullif(creation_block, 0) AS reached,
           history_status <> 'filled' AND coalesce(bf.n, 0) < 100000
               AND NOT (bf.n IS NULL AND creation_block = 0) AS dry
    FROM state s
    LEFT JOIN measured inc ON inc.token = s.token AND inc.load_kind = 'inc'
    LEFT JOIN measured bf ON bf.token = s.token AND bf.load_kind = 'bf'
    WHERE started
)
SELECT token, true AS initialized, coalesce(high, 0) AS max_ingested_block, coalesce(low, 0) AS min_ingested_block,
       CASE WHEN low <= nullif(creation_block, 0) THEN 'filled' ELSE 'unfilled' END AS history_status, creation_block
FROM state LEFT JOIN measured USING (token) WHERE NOT started
UNION ALL
SELECT token, true, coalesce(high, max_ingested_block), CASE WHEN dry THEN least(low, creation_block) ELSE low END,
       CASE WHEN dry OR reached THEN 'filled' ELSE history_status END, creation_block
FROM known
UNION ALL
SELECT token, initialized, max_ingested_block, min_ingested_block, history_status, creation_block
FROM ingest_cursors WHERE token NOT IN (SELECT token FROM tokens)"""

_RUN_SUMMARY = f"""
WITH {_SLICED_ROWS_CTE}
SELECT token, count(block) AS fetched, count(block) FILTER (WHERE {METHOD_NAME} = 'approve') AS approvals,
       count(block) FILTER (WHERE {METHOD_NAME} <> 'approve' AND coalesce(is_error, '1') = '1') AS failed,
       count(block) FILTER (WHERE {IS_SUCCESSFUL_NON_APPROVAL}) AS saved,
       c.max_ingested_block AS new_head, c.min_ingested_block AS new_floor, c.history_status
FROM ({ADVANCED_CURSORS}) c LEFT JOIN sliced USING (token) WHERE {IS_REGISTERED_TOKEN} GROUP BY ALL"""

LOG_OF_TWO_RUNS = f"""
WITH after_first AS ({ADVANCED_CURSORS})
SELECT 1 AS run, * FROM ({_RUN_SUMMARY})
UNION ALL
SELECT 2, * FROM (WITH ingest_cursors AS (FROM after_first) FROM ({_RUN_SUMMARY}))"""

CAUGHT_UP_MONTHS = f"""
WITH {_PENDING_ROWS_CTE}
SELECT token, {UTC_MONTH} AS month, count(DISTINCT lower(tx_hash)) AS transactions,
       min(block) AS first_block, max(block) AS last_block
FROM waiting WHERE {IS_SUCCESSFUL_NON_APPROVAL} AND block >= creation_block GROUP BY ALL"""

BLOCK_RANGE_SLICES = f"""
WITH {FEED_CTE}
SELECT request_id, token, block AS block_number, ingest_seq, tx_hash
FROM fetch_requests JOIN feed USING (token) WHERE block BETWEEN start_block AND end_block
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY if(sort_order = 'desc', -block, block)) <= row_budget"""

INGEST_BACKLOG = f"""
WITH {FEED_CTE}
SELECT token,
       count(block) FILTER (WHERE initialized IS NULL) AS unstarted_rows,
       count(block) FILTER (WHERE block > max_ingested_block) AS ahead_rows,
       count(block) FILTER (WHERE block <= max_ingested_block AND block < min_ingested_block) AS behind_rows,
       count(block) FILTER (WHERE block BETWEEN min_ingested_block AND max_ingested_block) AS covered_rows,
       max(block) AS newest_block,
       if(max(block) < max(max_ingested_block), 0, max(block) - max(max_ingested_block)) AS blocks_ahead
FROM tokens LEFT JOIN (SELECT * FROM ingest_cursors WHERE initialized) USING (token) LEFT JOIN feed USING (token)
GROUP BY token"""

INGEST_AUDIT = f"""
WITH judged AS (
    SELECT *, {IS_WELL_FORMED} AS usable, {METHOD_NAME} = 'approve' AS approval, coalesce(is_error, '1') = '1' AS reverted
    FROM raw_transactions
)
SELECT token, count(*) AS fetched, count(*) FILTER (WHERE NOT usable) AS malformed,
       count(*) FILTER (WHERE usable AND approval) AS approvals,
       count(*) FILTER (WHERE usable AND NOT approval AND reverted) AS failed,
       count(*) FILTER (WHERE usable AND NOT approval AND NOT reverted) AS kept,
       count(DISTINCT lower(tx_hash)) FILTER (WHERE usable AND NOT approval AND NOT reverted) AS kept_transactions
FROM judged GROUP BY token"""

MALFORMED_FIELDS = """
WITH fields AS (
    SELECT *, unnest(['block_number', 'epoch_s', 'value']) AS field,
           unnest([block_number, epoch_s, value]) AS raw_text, unnest([18, 10, 78]) AS digits
    FROM raw_transactions
)
SELECT DISTINCT ingest_seq, field, token, tx_hash, raw_text,
       CASE WHEN coalesce(raw_text, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(raw_text, '[0-9]+') THEN 'not_digits'
            WHEN length(raw_text) > digits THEN 'too_long' END AS reason
FROM fields WHERE reason IS NOT NULL"""

_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [lower({name})]) > 1 THEN '{name}' END"
    for name in "block_number block_hash epoch_s from_addr to_addr value input method_id function_name".split()
)

OVERLAP_CONFLICTS = f"""
SELECT token, lower(tx_hash) AS tx_hash, count(*) AS copies, count(DISTINCT ingest_seq) AS fetches,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq, concat_ws(',', {_CONFLICTING_FIELDS}) AS differing
FROM bronze_calls GROUP BY token, lower(tx_hash) HAVING count(*) > 1"""

_PAGES_CTE = """
valid AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM explorer_pages
), responses AS (
    SELECT *,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN (document ->> '$.status') = '1' AND json_type(document, '$.result') = 'ARRAY' THEN 'ok'
                WHEN (document ->> '$.message') = 'No transactions found' THEN 'empty' ELSE 'error' END AS outcome,
           CAST(if(outcome = 'ok', json_array_length(document, '$.result'), 0) AS INTEGER) AS record_count
    FROM valid
), records AS (
    SELECT page_id, token, fetched_at, CAST(unnest(range(record_count)) AS INTEGER) AS pos,
           unnest(json_extract(document, '$.result[*]')) AS record
    FROM responses WHERE outcome = 'ok'
)"""

PAGE_OUTCOMES = f"""
WITH {_PAGES_CTE}
SELECT page_id, token, outcome, record_count, document ->> '$.message' AS message,
       CASE WHEN outcome = 'error' AND json_type(document, '$.result') = 'VARCHAR' THEN document ->> '$.result' END
           AS detail
FROM responses"""

BRONZE_FROM_PAGES = f"""
WITH {_PAGES_CTE}, fetched AS (
    SELECT page_id, pos, token, record ->> '$.hash' AS tx_hash, record ->> '$.blockNumber' AS block_number,
           record ->> '$.blockHash' AS block_hash, record ->> '$.timeStamp' AS epoch_s,
           record ->> '$.from' AS from_addr, record ->> '$.to' AS to_addr, record ->> '$.value' AS value,
           record ->> '$.input' AS input, record ->> '$.methodId' AS method_id,
           record ->> '$.functionName' AS function_name, record ->> '$.isError' AS is_error
    FROM records
)
SELECT * EXCLUDE (is_error), {UTC_MONTH} AS month FROM fetched WHERE {IS_WELL_FORMED} AND {IS_SUCCESSFUL_NON_APPROVAL}"""

PAGE_SCHEMA_DRIFT = f"""
WITH {_PAGES_CTE}, objects AS (
    SELECT token, record, count(*) OVER (PARTITION BY token) AS total,
           DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS day
    FROM records WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS field FROM objects
)
SELECT token, field, count(*) AS present,
       count(*) FILTER (WHERE coalesce(record ->> ('$."' || field || '"'), '') = '') AS blank,
       max(total) - count(*) AS absent, min(day) AS first_date, max(day) AS last_date
FROM fields GROUP BY token, field"""

BLOCK_COVERAGE = f"""
WITH {_PAGES_CTE}, covering AS (
    SELECT *, max(end_block) OVER (
        PARTITION BY token ORDER BY start_block, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM responses WHERE outcome IN ('ok', 'empty') AND record_count < 10000 AND start_block <= end_block
), numbered AS (
    SELECT *, count(*) FILTER (WHERE start_block - 1 > reach) OVER (PARTITION BY token ORDER BY start_block) AS number
    FROM covering
)
SELECT token, min(start_block) AS first_block, max(end_block) AS last_block, count(*) AS pages,
       lead(min(start_block)) OVER (PARTITION BY token ORDER BY number) - max(end_block) - 1 AS gap_after
FROM numbered GROUP BY token, number"""
