SELECT publisher,
    row_number() OVER (
        PARTITION BY publisher ORDER BY rating_gap DESC, engagement_score DESC NULLS LAST, book_key
    )::INTEGER AS priority_rank,
    book_key, title, authors, book_category, rating_gap, engagement_score
FROM {{master_dataset}}
WHERE rating_gap > 0
QUALIFY priority_rank <= 5
