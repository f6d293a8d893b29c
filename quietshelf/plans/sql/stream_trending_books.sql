SELECT rated_at::DATE - days_back AS period_start, book_key, count(*) AS vote_count,
    sum(book_rating)::DOUBLE / count(*) / 2 AS period_rating
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM {{stream_clean_ratings}})
JOIN {{clean_catalog}} ON isbn_clean = isbn
WHERE rated_at IS NOT NULL AND goodreads_review_count < 500
GROUP BY 1, 2
HAVING vote_count >= 5 AND period_rating >= 4
