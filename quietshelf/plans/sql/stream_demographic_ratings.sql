SELECT isbn_clean AS isbn, age_group, avg(book_rating) AS rating_avg, count(*) AS rating_count
FROM {{stream_clean_ratings}}
JOIN {{clean_readers}} USING (user_id)
GROUP BY ALL
HAVING count(*) >= 5
