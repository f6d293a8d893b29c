SELECT *
FROM {{master_dataset}}
WHERE bc_rating >= 4 AND goodreads_review_count < 500 AND bc_rating_count >= 20
