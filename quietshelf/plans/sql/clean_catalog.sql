SELECT book_key, isbn, title, authors, goodreads_rating, goodreads_review_count, page_count,
    publication_date, publisher, language, is_uk_publisher
FROM {{catalog_records}}
WHERE NOT is_update AND book_key IS NOT NULL AND has_valid_rating
QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY source_order) = 1
