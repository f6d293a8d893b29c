SELECT book_key, title, goodreads_review_count, bc_rating_normalized AS bc_rating, bc_rating_count,
    coalesce(new_votes, 0) AS new_votes,
    book_key IN (SELECT book_key FROM {{hidden_gems}}) AS was_gem
FROM {{clean_catalog}}
JOIN {{community_ratings_merge}} USING (isbn)
LEFT JOIN (
    SELECT isbn_clean AS isbn, count(*) AS new_votes FROM {{stream_clean_ratings}} GROUP BY ALL
) USING (isbn)
WHERE bc_rating_normalized >= 4 AND bc_rating_count >= 20 AND goodreads_review_count < 500
