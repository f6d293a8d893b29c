SELECT publisher, book_category, count(*) AS book_count, count(bc_rating) AS rated_count,
    count(*) FILTER (rating_gap > 0) AS positive_gap_count,
    avg(engagement_score) AS avg_engagement, avg(rating_gap) AS avg_gap
FROM {{master_dataset}}
GROUP BY CUBE (publisher, book_category)
HAVING count(*) > 0
