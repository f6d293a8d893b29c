SELECT book_key, if(rating_difference > 0.5, 'community', 'catalog') AS favored_by,
    title, authors, goodreads_rating, bc_rating, rating_difference
FROM {{rating_comparison}}
WHERE rating_difference > 0.5 OR rating_difference < -0.5
