WITH keys AS {{catalog_book_keys}}
SELECT 'isbn_format' AS check_name, count(*) AS checked, count(*) - count(isbn) AS violations
FROM keys
UNION ALL
SELECT 'rating_range', count(*),
    count(*) FILTER (({{number average_rating}} BETWEEN 0 AND 5) IS NOT TRUE)
FROM catalog_books WHERE average_rating IS NOT NULL
UNION ALL
SELECT 'page_range', count(*),
    count(*) FILTER (({{number num_pages}} BETWEEN 10 AND 2000) IS NOT TRUE)
FROM catalog_books WHERE num_pages IS NOT NULL
UNION ALL
SELECT 'age_range', count(*),
    count(*) FILTER (({{number age}} BETWEEN 10 AND 100) IS NOT TRUE)
FROM readers WHERE age IS NOT NULL
UNION ALL
SELECT 'book_key_unique', count(book_key), count(book_key) - count(DISTINCT book_key) FROM keys
UNION ALL
SELECT 'book_support', count(*), count(*) FILTER (votes < 10)
FROM (SELECT count(*) AS votes FROM {{clean_ratings}} GROUP BY isbn_clean)
UNION ALL
SELECT 'segment_support', count(*), count(*) FILTER (votes < 5)
FROM (
    SELECT count(*) AS votes FROM {{enriched_ratings}}
    WHERE age_group IS NOT NULL
    GROUP BY isbn_clean, age_group
)
UNION ALL
SELECT 'title_required', count(*), count(*) - count(title) FROM {{clean_catalog}}
UNION ALL
SELECT 'community_isbn_unique', count(*), count(*) - count(DISTINCT isbn) FROM {{community_ratings}}
UNION ALL
SELECT 'user_id_required', count(*), count(*) - count(user_id) FROM readers
UNION ALL
SELECT 'user_id_unique', count(user_id), count(user_id) - count(DISTINCT user_id) FROM readers
