SELECT language, age_group, count(DISTINCT book_key) AS book_count,
    sum(rating_count)::BIGINT AS total_ratings,
    sum(rating_avg * rating_count) / sum(rating_count) AS avg_rating
FROM {{clean_catalog}} b
JOIN {{demographic_ratings}} d ON b.isbn = d.isbn
GROUP BY ALL
