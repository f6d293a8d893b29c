WITH entries (list_name, item_key, item_name, score) AS (
    SELECT 'engagement', book_key, title, engagement_score FROM {{master_dataset}}
    UNION ALL
    SELECT 'uk_publishers', publisher, publisher, avg_engagement FROM {{uk_publisher_performance}}
    UNION ALL
    SELECT favored_by || '_favorites', book_key, title, rating_difference
    FROM {{rating_gap_favorites}}
    UNION ALL
    SELECT 'hidden_gems', book_key, title, bc_rating FROM {{hidden_gems}}
)
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY if(list_name = 'catalog_favorites', score, -score) NULLS LAST, item_key
    )::INTEGER AS list_rank,
    item_key, item_name, score
FROM entries
QUALIFY list_rank <= if(list_name = 'hidden_gems', 15, 10)
