"""DuckDB reference SQL for the decoding queries."""

from ledgerloom.queries.shared_sql import (
    IS_REGISTERED_TOKEN,
    METHOD_NAME,
    TRIM_WHITESPACE_PATTERN,
    UTC_DATE,
    UTC_MONTH,
    IS_WELL_FORMED,
)

_TRANSFER_COLUMNS = "token, tx_hash, block_number, block_hash, epoch_s, caller, from_addr, to_addr, value, amount_raw"

_CALLS_CTE = f"""
calls AS (
    SELECT token, lower(tx_hash) AS tx_hash, ingest_seq, count(*) OVER (PARTITION BY token, lower(b.tx_hash)) AS copies,
           TRY_CAST(block_number AS BIGINT) AS block_number, block_hash, TRY_CAST(epoch_s AS BIGINT) AS epoch_s,
           lower(from_addr) AS from_addr, lower(to_addr) AS to_addr, TRY_CAST(value AS DOUBLE) AS value,
           lower(input) AS input, lower(method_id) AS method_id, lower(function_name) AS function_name,
           {UTC_DATE} AS date_utc, {UTC_MONTH} AS month, CAST(day({UTC_DATE}) AS INTEGER) AS day_of_month,
           b.value AS value_text
    FROM bronze_calls b WHERE {IS_REGISTERED_TOKEN} AND {IS_WELL_FORMED}
    QUALIFY row_number() OVER (PARTITION BY token, lower(b.tx_hash) ORDER BY ingest_seq) = 1
)"""

_PARAMETERS_CTE = rf"""
signatures AS (
    SELECT lower(function_name) AS signature, count(*) AS row_count FROM bronze_calls
    WHERE function_name IS NOT NULL GROUP BY 1
), listings AS (
    SELECT signature, string_split(listing, ',') AS pieces
    FROM (SELECT *, regexp_extract(signature, '(?s)\((.*?)\)', 1) AS listing FROM signatures)
    WHERE regexp_replace(listing, {TRIM_WHITESPACE_PATTERN}, '', 'g') <> ''
), pieces AS (
    SELECT signature, CAST(len(pieces) AS INTEGER) AS param_count, CAST(unnest(range(len(pieces))) AS INTEGER) AS pos,
           string_split(regexp_replace(unnest(pieces), {TRIM_WHITESPACE_PATTERN}, '', 'g'), ' ') AS parts
    FROM listings
), params AS (
    SELECT signature, pos, parts[1] AS param_type, if(len(parts) > 1, parts[-1], 'param_' || pos) AS param_name,
           param_count
    FROM pieces
)"""

# Convert hex to decimal with Horner's method, using three 30-digit limbs (least significant first).
_LIMB_BASE = f"CAST('{10**30}' AS HUGEINT)"
_WORD_LIMBS = f"""list_reduce(
    list_transform(string_split(word, ''), lambda c: CAST([strpos('0123456789abcdef', c) - 1, 0, 0] AS HUGEINT[])),
    lambda n, d: [(n[1] * 16 + d[1]) % {_LIMB_BASE},
                  (n[2] * 16 + (n[1] * 16 + d[1]) // {_LIMB_BASE}) % {_LIMB_BASE},
                  n[3] * 16 + (n[2] * 16 + (n[1] * 16 + d[1]) // {_LIMB_BASE}) // {_LIMB_BASE}])"""
_WORD_DIGITS = f"""coalesce(nullif(ltrim(array_to_string(
    list_transform(list_reverse({_WORD_LIMBS}), lambda limb: lpad(CAST(limb AS VARCHAR), 30, '0')),
    ''), '0'), ''), '0')"""

_ARGUMENTS_CTE = f"""{_PARAMETERS_CTE}, words AS (
    SELECT *, substr(input, 11 + 64 * pos, 64) AS word
    FROM (SELECT DISTINCT ingest_seq, lower(function_name) AS signature, lower(input) AS input FROM bronze_calls)
    JOIN params USING (signature) WHERE length(input) >= 10
), arguments AS (
    SELECT ingest_seq, pos, param_type, param_name,
           CASE WHEN length(word) < 64 THEN 'short'
                WHEN contains(param_type, 'address') THEN 'address'
                WHEN regexp_matches(param_type, 'int|bool') AND NOT regexp_full_match(word, '[0-9a-f]+') THEN 'invalid'
                WHEN contains(param_type, 'int') THEN 'integer'
                WHEN contains(param_type, 'bool') THEN 'boolean'
                WHEN contains(param_type, 'bytes') AND NOT contains(param_type, '[') AND param_type <> 'bytes'
                    THEN 'bytes'
                ELSE 'pointer' END AS kind,
           CASE kind WHEN 'short' THEN 'Error: chunk too short (' || word || ')'
                     WHEN 'address' THEN '0x' || right(word, 40)
                     WHEN 'invalid' THEN 'Failed to decode'
                     WHEN 'integer' THEN {_WORD_DIGITS}
                     WHEN 'boolean' THEN if(ltrim(word, '0') = '', 'false', 'true')
                     WHEN 'bytes' THEN '0x' || word
                     ELSE 'Raw/Pointer: 0x' || word END AS arg_value
    FROM words
), named AS (
    SELECT ingest_seq, param_name, min(pos) AS place, arg_max(kind, pos) AS kind, arg_max(arg_value, pos) AS arg_value
    FROM arguments GROUP BY ALL
)"""


def _is_transfer(signature: str) -> str:
    return rf"coalesce(regexp_matches({signature}, '^transfer(from)?\('), false)"


def _coalesce_arguments(kind: str, names: str) -> str:
    values = (
        f"max(arg_value) FILTER (WHERE kind = '{kind}' AND param_name = '{name}')"
        for name in names.split()
    )
    return f"coalesce({', '.join(values)})"


def _build_decode_cte(
    cte_name: str, sender_names: str, receiver_names: str, amount_names: str
) -> str:
    return f"""
{cte_name}_fields AS (
    SELECT ingest_seq, {_coalesce_arguments("address", sender_names)} AS decoded_from, {_coalesce_arguments("address", receiver_names)} AS decoded_to,
           {_coalesce_arguments("integer", amount_names)} AS decoded_amount
    FROM named GROUP BY ingest_seq
), {cte_name} AS (
    SELECT token, tx_hash, block_number, block_hash, epoch_s, c.from_addr AS caller,
           coalesce(decoded_from, c.from_addr) AS from_addr, coalesce(decoded_to, c.to_addr) AS to_addr,
           coalesce(CAST(decoded_amount AS DOUBLE) / power(10, coalesce(decimals, 18)), c.value) AS value,
           TRY_CAST(coalesce(decoded_amount, value_text || repeat('0', coalesce(decimals, 18))) AS DECIMAL(38, 0))
               AS amount_raw,
           month, ingest_seq, decoded_to IS NULL OR decoded_amount IS NULL AS fell_back
    FROM calls c JOIN tokens USING (token) LEFT JOIN {cte_name}_fields USING (ingest_seq)
    WHERE {_is_transfer("function_name")}
)"""


def _to_json_string(expr: str) -> str:
    return rf"""'"' || array_to_string(list_transform(regexp_extract_all({expr}, '(?s).'), lambda c:
        CASE WHEN c IN ('"', '\') THEN '\' || c
             WHEN unicode(c) BETWEEN 32 AND 126 THEN c
             WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || substr('btn fr', unicode(c) - 7, 1)
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END), '') || '"'"""


_SILVER_CTE = f"{_CALLS_CTE}, {_ARGUMENTS_CTE}, {_build_decode_cte('silver', 'from', 'to', 'value amount')}"

_DECODED_PARAMS_CTE = f"""{_CALLS_CTE}, {_ARGUMENTS_CTE}, members AS (
    SELECT ingest_seq, string_agg({_to_json_string("param_name")} || ': ' ||
        if(kind IN ('integer', 'boolean'), arg_value, {_to_json_string("arg_value")}), ', ' ORDER BY place) AS pairs
    FROM named GROUP BY ingest_seq
), documented AS (
    SELECT *, concat('{{', pairs, '}}') AS decoded_params FROM calls LEFT JOIN members USING (ingest_seq)
)"""

_STORED_TRANSFERS_CTE = (
    f"stored AS (SELECT {_TRANSFER_COLUMNS}, {UTC_MONTH} AS month FROM token_transfers)"
)

UNIQUE_CALLS = f"WITH {_CALLS_CTE} SELECT * EXCLUDE (value_text) FROM calls"

SIGNATURE_CATALOG = f"""
WITH {_PARAMETERS_CTE}
SELECT signature, coalesce(pos, -1) AS pos, param_type, param_name, coalesce(param_count, 0) AS param_count, row_count
FROM signatures LEFT JOIN params USING (signature)"""

CALL_ARGUMENTS = f"WITH {_ARGUMENTS_CTE} SELECT * FROM arguments"

CALL_FIELDS = f"""
WITH {_SILVER_CTE}
SELECT DISTINCT ingest_seq, {_is_transfer("lower(function_name)")} AS is_transfer,
       decoded_from, decoded_to, decoded_amount
FROM bronze_calls LEFT JOIN silver_fields USING (ingest_seq)"""

DECODED_TRANSFERS = f"WITH {_SILVER_CTE} SELECT {_TRANSFER_COLUMNS}, month FROM silver"

OTHER_CALLS = f"""
WITH {_DECODED_PARAMS_CTE}
SELECT token, tx_hash, block_number, block_hash, epoch_s, from_addr AS caller, from_addr, to_addr, value, input,
       method_id, function_name, decoded_params, month
FROM documented WHERE NOT {_is_transfer("function_name")}"""

METHOD_SAMPLE = f"""
WITH {_DECODED_PARAMS_CTE}
SELECT token, method_id, function_name, decoded_params, tx_hash, input FROM documented
QUALIFY row_number() OVER (PARTITION BY token, method_id ORDER BY block_number, tx_hash) = 1"""

EXPORTED_TRANSFERS = (
    f"WITH {_STORED_TRANSFERS_CTE} SELECT * FROM stored WHERE {IS_REGISTERED_TOKEN}"
)

DECODE_STATUS_COUNTS = f"""
WITH {_SILVER_CTE}, judged AS (
    SELECT token, month,
           CASE WHEN ingest_seq IN (SELECT ingest_seq FROM arguments WHERE kind = 'short') THEN 'short'
                WHEN ingest_seq IN (SELECT ingest_seq FROM arguments WHERE kind = 'invalid') THEN 'invalid'
                WHEN amount_raw IS NULL THEN 'overflow' WHEN fell_back THEN 'fallback' ELSE 'ok' END AS decode_status
    FROM silver
)
SELECT token, month, decode_status, count(*) AS transfers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY token, month) AS percent
FROM judged GROUP BY token, month, decode_status"""

TRANSFERS_WITH_ALIASES = f"""
WITH {_SILVER_CTE}, {_build_decode_cte("wide", "from _from sender", "to _to recipient", "value amount _value")}
SELECT token, tx_hash, w.caller, w.from_addr, w.to_addr, w.value, w.amount_raw,
       w.from_addr IS DISTINCT FROM s.from_addr OR w.to_addr IS DISTINCT FROM s.to_addr
           OR w.amount_raw IS DISTINCT FROM s.amount_raw AS changed
FROM wide w JOIN silver s USING (token, tx_hash)"""

FUNCTION_DISTRIBUTION = f"""
WITH {_CALLS_CTE}
SELECT token, month, {METHOD_NAME} AS method, count(*) AS calls, count(DISTINCT from_addr) AS callers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY token, month) AS percent
FROM calls GROUP BY 1, 2, 3"""

RECOVERED_SIGNATURES = f"""
WITH {_CALLS_CTE}, commonest AS (
    SELECT method_id, function_name AS signature, count(*) AS votes FROM calls WHERE function_name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY method_id ORDER BY votes DESC, signature) = 1
)
SELECT token, tx_hash, method_id, signature, coalesce(votes, 0) AS support, {_is_transfer("signature")} AS is_transfer
FROM calls LEFT JOIN commonest USING (method_id) WHERE coalesce(function_name, '') = ''"""

MONTHS_AFTER_REPLACEMENT = f"""
WITH {_SILVER_CTE}, {_STORED_TRANSFERS_CTE}, outcome AS (
    SELECT token, month, true AS replaced, block_number, amount_raw FROM silver
    UNION ALL
    SELECT token, month, false, block_number, amount_raw FROM stored ANTI JOIN silver USING (token, month)
)
SELECT token, month, replaced, count(*) AS row_count, min(block_number) AS first_block, max(block_number) AS last_block,
       coalesce(sum(amount_raw), 0) AS total_amount_raw
FROM outcome GROUP BY ALL"""

RECONCILED_TRANSFERS = f"""
WITH {_SILVER_CTE}, old AS (
    SELECT * REPLACE (lower(tx_hash) AS tx_hash) FROM token_transfers WHERE {IS_REGISTERED_TOKEN}
), compared AS (
    SELECT token, count(o.caller) AS stored, count(n.caller) > 0 AS decoded,
           count(*) FILTER (WHERE o.block_number = n.block_number AND o.epoch_s = n.epoch_s AND o.caller = n.caller
               AND o.from_addr = n.from_addr AND o.to_addr IS NOT DISTINCT FROM n.to_addr
               AND o.block_hash IS NOT DISTINCT FROM n.block_hash AND o.amount_raw IS NOT DISTINCT FROM n.amount_raw
           ) AS equal
    FROM old o FULL JOIN silver n USING (token, tx_hash) GROUP BY token, tx_hash
)
SELECT token, count(*) FILTER (WHERE stored = 1 AND equal = 1) AS matching,
       count(*) FILTER (WHERE stored > 1 AND equal = stored) AS repeated,
       count(*) FILTER (WHERE decoded AND equal < stored) AS outdated,
       count(*) FILTER (WHERE stored = 0) AS missing, count(*) FILTER (WHERE NOT decoded) AS unbacked
FROM compared GROUP BY token"""

SUPPLY_CHANGES = f"""
WITH {_CALLS_CTE}, {_ARGUMENTS_CTE}, amounts AS (
    SELECT ingest_seq, TRY_CAST({_coalesce_arguments("integer", "value amount _value")} AS DECIMAL(38, 0)) AS amount
    FROM named GROUP BY ingest_seq
), changes AS (
    SELECT token, month, amount, if({METHOD_NAME} = 'mint', 1, -1) AS sign, power(10, coalesce(decimals, 18)) AS unit
    FROM calls JOIN tokens USING (token) LEFT JOIN amounts USING (ingest_seq)
    WHERE {METHOD_NAME} IN ('mint', 'burn', 'burnfrom')
)
SELECT token, month, count(*) FILTER (WHERE sign > 0) AS mints, count(*) FILTER (WHERE sign < 0) AS burns,
       count(*) - count(amount) AS unknown_amounts,
       coalesce(sum(amount) FILTER (WHERE sign > 0), 0) / unit AS minted,
       coalesce(sum(amount) FILTER (WHERE sign < 0), 0) / unit AS burned,
       coalesce(sum(amount * sign), 0) / unit AS net_change
FROM changes GROUP BY token, month, unit"""

MERGED_TRANSFERS = f"""
WITH {_SILVER_CTE}, {_STORED_TRANSFERS_CTE}
SELECT {_TRANSFER_COLUMNS}, month,
       if(EXISTS (FROM stored o WHERE o.token = n.token AND lower(o.tx_hash) = n.tx_hash), 'updated', 'inserted')
           AS origin
FROM silver n
UNION ALL
SELECT *, 'kept' FROM stored o WHERE NOT EXISTS (FROM silver n WHERE o.token = n.token AND lower(o.tx_hash) = n.tx_hash)
"""
