WITH stored AS {{clean_catalog}}, winners AS (
    SELECT book_key, isbn, title, authors, goodreads_rating, goodreads_review_count, page_count,
        publication_date, publisher, language, is_uk_publisher, update_id
    FROM {{catalog_records}}
    WHERE is_update AND book_key IS NOT NULL AND has_valid_rating AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT *, if(book_key IN (SELECT book_key FROM stored), 'updated', 'inserted') AS change_type
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM stored WHERE book_key NOT IN (SELECT book_key FROM winners)
