"""DuckDB reference queries for the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_EXPR} AS folded FROM documents)
    WINDOW equal AS (PARTITION BY folded)"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 13) AS width FROM benchmark),
    windows AS (
        SELECT item, width, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
        FROM items WHERE width > 0),
    runs AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (width, run)),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN found USING (doc_id)"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
               if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""
