SELECT genre, count(*) AS book_count, count(bc_rating) AS rated_count,
    count(*) FILTER (book_key IN (SELECT book_key FROM {{hidden_gems}})) AS gem_count,
    avg(goodreads_rating) AS avg_rating, avg(bc_rating) AS avg_bc_rating,
    avg(engagement_score) AS avg_engagement
FROM {{master_dataset}}
JOIN {{genre_tags}} ON isbn = tagged_isbn
GROUP BY genre
