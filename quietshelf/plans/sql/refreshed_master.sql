WITH joined AS (
    SELECT b.*, c.* EXCLUDE (isbn)
    FROM {{catalog_upsert}} b
    LEFT JOIN {{community_ratings_merge}} c ON b.isbn = c.isbn
)
SELECT * FROM {{scored_books}}
