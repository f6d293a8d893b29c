WITH statistics AS {{community_ratings}}, joined AS (
    SELECT b.*, c.* EXCLUDE (isbn), c.isbn AS linked_isbn,
        CASE
            WHEN own.isbn IS NOT NULL THEN 'isbn'
            WHEN c.isbn IS NOT NULL THEN 'title'
            ELSE 'none'
        END AS link_type
    FROM {{clean_catalog}} b
    LEFT JOIN statistics own ON b.isbn = own.isbn
    LEFT JOIN {{fuzzy_match_books}} m ON b.book_key = m.book_key
    LEFT JOIN statistics c ON c.isbn = coalesce(own.isbn, m.matched_isbn)
)
SELECT s.*, j.link_type, j.linked_isbn
FROM {{scored_books}} s
JOIN joined j ON s.book_key = j.book_key
