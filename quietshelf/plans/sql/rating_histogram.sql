SELECT book_rating, count(*) AS rating_count,
    ['invalid', 'implicit', 'explicit'][sign(book_rating) + 2] AS feedback,
    (sum(count(*)) OVER (PARTITION BY sign(book_rating)))::BIGINT AS feedback_count
FROM reader_ratings
WHERE book_rating IS NOT NULL
GROUP BY book_rating
