SELECT min_rating, max_reviews, min_votes, publisher,
    count(*) AS gem_count, avg(bc_rating) AS avg_bc_rating
FROM {{master_dataset}}
JOIN unnest([3.5, 3.75, 4.0, 4.25, 4.5]::DOUBLE[]) r (min_rating) ON bc_rating >= min_rating
JOIN unnest([100, 500, 1000, 5000]) c (max_reviews) ON goodreads_review_count < max_reviews
JOIN unnest([10, 20, 50, 100]) v (min_votes) ON bc_rating_count >= min_votes
GROUP BY ALL
