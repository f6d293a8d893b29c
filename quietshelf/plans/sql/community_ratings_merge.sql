WITH votes AS (
    SELECT isbn_clean, book_rating FROM {{clean_ratings}}
    UNION ALL
    SELECT isbn_clean, book_rating FROM {{stream_clean_ratings}}
)
SELECT * FROM {{rating_statistics}}
