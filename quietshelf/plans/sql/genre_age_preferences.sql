SELECT genre, age_group, count(*) AS rating_count, avg(book_rating) AS avg_rating,
    (count(*) / sum(count(*)) OVER (PARTITION BY age_group))
        / (sum(count(*)) OVER (PARTITION BY genre) / sum(count(*)) OVER ()) AS lift
FROM {{enriched_ratings}}
JOIN {{genre_tags}} ON isbn_clean = tagged_isbn
WHERE age_group IS NOT NULL
GROUP BY genre, age_group
QUALIFY rating_count >= 5
