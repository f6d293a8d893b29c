SELECT author, count(*) AS book_count, avg(goodreads_rating) AS avg_rating,
    avg(bc_rating) AS avg_bc_rating, sum(goodreads_review_count)::BIGINT AS total_reviews,
    count(*) FILTER (book_key IN (SELECT book_key FROM {{hidden_gems}})) AS gem_count
FROM {{master_dataset}}
JOIN {{book_authors}} USING (book_key)
GROUP BY author
