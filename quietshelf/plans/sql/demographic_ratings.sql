SELECT isbn_clean AS isbn, age_group,
    sum(book_rating)::DOUBLE / count(*) AS rating_avg, count(*) AS rating_count
FROM {{enriched_ratings}}
WHERE age_group IS NOT NULL
GROUP BY isbn_clean, age_group
HAVING count(*) >= 5
