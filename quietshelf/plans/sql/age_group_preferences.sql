SELECT age_group, count(DISTINCT isbn) AS book_count, avg(rating_avg) AS avg_rating,
    sum(rating_count)::BIGINT AS total_ratings
FROM {{demographic_ratings}}
GROUP BY ALL
