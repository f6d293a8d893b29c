WITH joined AS (
    SELECT b.*, c.* EXCLUDE (isbn)
    FROM {{clean_catalog}} b
    LEFT JOIN {{community_ratings}} c ON b.isbn = c.isbn
)
SELECT * FROM {{scored_books}}
