SELECT publisher,
    {{rounded_mean goodreads_rating}} AS avg_rating,
    count(*) AS book_count,
    {{rounded stddev_samp(goodreads_rating)}} AS rating_std,
    {{rounded_mean goodreads_review_count}} AS avg_reviews,
    {{rounded_mean bc_rating}} AS avg_bc_rating,
    {{rounded_mean engagement_score}} AS avg_engagement
FROM {{master_dataset}}
WHERE is_uk_publisher
GROUP BY publisher
