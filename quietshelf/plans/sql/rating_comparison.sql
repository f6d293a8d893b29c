SELECT *, bc_rating - goodreads_rating AS rating_difference
FROM {{master_dataset}}
WHERE bc_rating IS NOT NULL
