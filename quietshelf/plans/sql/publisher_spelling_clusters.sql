WITH RECURSIVE names AS (
    SELECT publisher, count(*) AS book_count, {{squeeze publisher}} AS form
    FROM {{clean_catalog}}
    GROUP BY publisher
), links AS (
    SELECT a.publisher, b.publisher AS other
    FROM names a
    JOIN names b ON abs(length(a.form) - length(b.form)) <= 1
    WHERE (a.form = b.form AND a.form <> '')
        OR (least(length(a.form), length(b.form)) >= 8 AND levenshtein(a.form, b.form) = 1)
), reach (publisher, other) AS (
    SELECT publisher, publisher FROM names
    UNION
    SELECT reach.publisher, links.other FROM reach JOIN links ON reach.other = links.publisher
)
SELECT n.publisher, n.book_count,
    first(m.publisher ORDER BY m.book_count DESC, m.publisher) AS cluster_name,
    count(*) AS cluster_spellings, sum(m.book_count)::BIGINT AS cluster_books
FROM reach
JOIN names n ON reach.publisher = n.publisher
JOIN names m ON reach.other = m.publisher
GROUP BY n.publisher, n.book_count
