WITH raw AS (
    SELECT records.*, lines.header
    FROM {{read_catalog_files}} records
    JOIN {{loaded_lines}} lines USING (line_id)
)
SELECT book_key, isbn, title, authors, goodreads_rating,
    CASE WHEN list_contains(header, 'ratings_count') THEN goodreads_review_count END
        AS goodreads_review_count,
    page_count, publication_date, publisher, language, is_uk_publisher
FROM {{screened_records}}
WHERE book_key IS NOT NULL AND (has_valid_rating OR NOT list_contains(header, 'average_rating'))
QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY line_id) = 1
