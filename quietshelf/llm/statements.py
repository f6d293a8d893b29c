"""Reference DuckDB SQL for selected corpus queries, used by tests to compute expected results."""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(n_bytes - 49)) AS start,
        unnest([substr(digits, 2 * k + 1, 100) FOR k IN range(n_bytes - 49)]) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), steps AS (
    SELECT doc_id, start, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS reached
    FROM repeated
), cuts AS (
    SELECT doc_id, max(start) + 50 AS last_end,
        list([coalesce(reached, 0), start] ORDER BY start)
            FILTER (reached IS NULL OR reached < start) AS gaps
    FROM steps GROUP BY doc_id
), rest AS (
    SELECT doc_id, n_bytes, coalesce(len(gaps), 0) AS n_spans, unhex(concat(
        array_to_string([digits[2 * gap[1] + 1:2 * gap[2]] FOR gap IN gaps], ''),
        substr(digits, 2 * coalesce(last_end, 0) + 1)
    )) AS kept
    FROM texts LEFT JOIN cuts USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
    sha256(kept) AS kept_sha256
FROM rest
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[k:k + 3], ' ') FOR k IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, k, 5))::INT + 1]
        FOR k IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

_WORD_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORD_TOKENS} AS words, least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, unnest(
        [array_to_string(words[k + 1:k + width], ' ') FOR k IN range(len(words) - width + 1)]
    ) AS content
    FROM items WHERE width > 0
), texts AS (
    SELECT doc_id, {_WORD_TOKENS} AS words FROM documents
), runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(
        [array_to_string(words[k + 1:k + width], ' ') FOR k IN range(len(words) - width + 1)]
    ) AS content
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (width, content)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
