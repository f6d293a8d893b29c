WITH records AS (SELECT * FROM {{catalog_records}} WHERE NOT is_update),
    rejects AS {{catalog_rejects}},
    books AS {{clean_catalog}}
SELECT (SELECT count(*) FROM records) AS rows_in,
    (SELECT count(isbn) FROM records) AS with_isbn,
    (SELECT count(*) FROM records WHERE isbn IS NULL) AS without_isbn,
    (SELECT count(*) FROM rejects WHERE reason = 'no_key') AS removed_no_key,
    (SELECT count(*) FROM rejects WHERE reason = 'bad_rating') AS removed_bad_rating,
    (SELECT count(*) FROM rejects WHERE reason = 'duplicate') AS removed_duplicate,
    (SELECT count(*) FROM books) AS rows_out,
    (SELECT count(isbn) FROM books) AS out_with_isbn,
    (SELECT count(*) FROM books WHERE is_uk_publisher) AS out_uk_books,
    (SELECT count(DISTINCT publisher) FROM records WHERE book_key IS NOT NULL AND has_valid_rating)
        AS publisher_count,
    100 * (SELECT count(*) FROM rejects) / (SELECT nullif(count(*), 0) FROM records)
        AS percent_removed
