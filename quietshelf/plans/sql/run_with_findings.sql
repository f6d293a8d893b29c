WITH statistics AS (
    SELECT * EXCLUDE (source_name) REPLACE (value_count::DOUBLE AS value_count)
    FROM {{numeric_profile}}
    WHERE source_name = 'community_ratings'
), candidates (finding, item, score) AS (
    SELECT favored_by || '_favorites', book_key, rating_difference FROM {{rating_gap_favorites}}
    UNION ALL
    SELECT 'hidden_gems', book_key, bc_rating
    FROM {{master_dataset}}
    WHERE bc_rating >= 4.25 AND goodreads_review_count < 1000 AND bc_rating_count >= 15
), listed AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY finding ORDER BY if(finding = 'catalog_favorites', score, -score), item
        )::DOUBLE AS list_rank
    FROM candidates
    QUALIFY list_rank <= if(finding = 'hidden_gems', 15, 10)
)
SELECT 'book_statistics' AS finding, column_name AS item, measure, 3 AS stage, value
FROM statistics UNPIVOT INCLUDE NULLS (
    value FOR measure IN (value_count, mean_value, std_value, min_value, p25, p50, p75, max_value)
)
UNION ALL
SELECT finding, item, measure, 5, value
FROM listed UNPIVOT (value FOR measure IN (list_rank, score))
UNION ALL
SELECT finding, 'all', 'book_count', 5, count(item)
FROM (VALUES ('community_favorites'), ('catalog_favorites'), ('hidden_gems')) lists (finding)
LEFT JOIN candidates USING (finding)
GROUP BY finding
