SELECT publisher,
    {{rounded_mean goodreads_rating}} AS avg_rating,
    {{rounded_mean goodreads_review_count}} AS avg_reviews,
    {{rounded_mean engagement_score}} AS avg_engagement,
    count(title) AS book_count
FROM {{dashboard_export}}
GROUP BY publisher
