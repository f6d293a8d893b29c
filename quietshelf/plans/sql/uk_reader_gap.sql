SELECT isbn_clean AS isbn, title, publisher, is_uk_publisher,
    count(*) FILTER (is_uk) AS uk_count, count(*) FILTER (NOT is_uk) AS other_count,
    avg(book_rating) FILTER (is_uk) AS uk_rating,
    avg(book_rating) FILTER (NOT is_uk) AS other_rating,
    uk_rating - other_rating AS uk_gap
FROM {{enriched_ratings}} r
LEFT JOIN {{clean_catalog}} b ON r.isbn_clean = b.isbn
GROUP BY isbn_clean, title, publisher, is_uk_publisher
HAVING uk_count >= 5 AND other_count >= 5
