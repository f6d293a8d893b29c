SELECT publisher, book_category, count(*) AS book_count, avg(engagement_score) AS avg_engagement
FROM {{dashboard_export}}
WHERE is_uk_publisher = 'True'
GROUP BY ALL
