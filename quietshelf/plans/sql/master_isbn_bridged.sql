WITH votes AS (
    SELECT {{edition isbn_clean}} AS isbn_clean, book_rating FROM {{clean_ratings}}
), joined AS (
    SELECT b.*, c.* EXCLUDE (isbn)
    FROM {{clean_catalog}} b
    LEFT JOIN {{rating_statistics}} c ON {{edition b.isbn}} = c.isbn
)
SELECT * FROM {{scored_books}}
