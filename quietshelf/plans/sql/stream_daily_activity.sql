SELECT {{utc rated_at}}::DATE AS rating_day, count(*) AS event_count,
    count(*) FILTER (book_rating > 0) AS explicit_count,
    count(*) FILTER (book_rating = 0) AS implicit_count,
    avg(book_rating) FILTER (book_rating > 0) AS avg_rating,
    count(*) FILTER ({{utc received_at}} > {{utc rated_at}} + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM rating_feed)
WHERE rated_at IS NOT NULL
GROUP BY 1
