SELECT book_key,
    CASE
        WHEN o.book_category IS NULL THEN 'entered'
        WHEN n.book_category IS NULL THEN 'left'
        ELSE 'recategorized'
    END AS change_type,
    o.book_category AS old_category, n.book_category AS new_category,
    o.bc_rating AS old_bc_rating, n.bc_rating AS new_bc_rating,
    o.goodreads_review_count AS old_reviews, n.goodreads_review_count AS new_reviews
FROM {{master_dataset}} o
FULL JOIN {{refreshed_master}} n USING (book_key)
WHERE o.book_category IS DISTINCT FROM n.book_category
