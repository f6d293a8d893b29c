WITH liked AS (
    SELECT {{edition isbn_clean}} AS edition,
        sum(book_rating)::DOUBLE / count(*) / 2 AS bc_rating, count(*) AS bc_rating_count
    FROM {{clean_ratings}}
    GROUP BY 1
    HAVING bc_rating >= 4 AND bc_rating_count >= 20
), listings AS (
    SELECT {{edition isbn_clean}} AS edition, isbn_clean, book_title, book_author
    FROM {{clean_community_books}}
    QUALIFY row_number() OVER (PARTITION BY edition ORDER BY source_order) = 1
)
SELECT *
FROM liked
LEFT JOIN listings USING (edition)
WHERE edition NOT IN (SELECT {{edition isbn}} FROM {{clean_catalog}} WHERE isbn IS NOT NULL)
