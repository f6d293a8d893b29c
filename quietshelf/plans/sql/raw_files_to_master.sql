WITH votes AS (
    SELECT {{normal_isbn isbn}} AS isbn_clean, book_rating
    FROM {{read_rating_files}}
    WHERE book_rating > 0 AND isbn_clean IS NOT NULL
), joined AS (
    SELECT b.*, c.* EXCLUDE (isbn)
    FROM {{clean_catalog_files}} b
    LEFT JOIN {{rating_statistics}} c ON b.isbn = c.isbn
)
SELECT * FROM {{scored_books}}
