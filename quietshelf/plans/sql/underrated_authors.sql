SELECT author, count(DISTINCT book_key) AS book_count, count(book_rating) AS vote_count,
    sum(book_rating)::DOUBLE / count(book_rating) / 2 AS pooled_rating,
    max(goodreads_review_count) AS max_reviews
FROM {{clean_catalog}} b
JOIN {{book_authors}} USING (book_key)
LEFT JOIN {{clean_ratings}} r ON b.isbn = r.isbn_clean
GROUP BY author
HAVING vote_count >= 20 AND pooled_rating >= 4 AND max_reviews < 500
