SELECT country, count(*) AS rating_count, avg(book_rating) AS avg_rating, count(age) AS aged_count,
    CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT book_rating) FILTER (age IS NOT NULL) > 1
        THEN corr(age, book_rating)
    END AS age_rating_corr
FROM {{clean_ratings}}
JOIN {{clean_readers}} USING (user_id)
GROUP BY country
