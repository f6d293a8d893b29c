WITH members AS (
    SELECT DISTINCT user_id, age_group, is_uk FROM {{clean_readers}} WHERE user_id IS NOT NULL
), activity AS (
    SELECT m.user_id, age_group, is_uk, count(book_rating) AS entries,
        count(*) FILTER (book_rating = 0) AS zeros,
        nullif(count(*) FILTER (book_rating > 0), 0) AS ratings,
        avg(book_rating) FILTER (book_rating > 0) AS own_mean
    FROM members m
    LEFT JOIN reader_ratings r ON m.user_id = r.user_id AND book_rating >= 0
    GROUP BY ALL
)
SELECT age_group, is_uk, count(*) AS reader_count, count(ratings) AS rater_count,
    sum(entries)::BIGINT AS entry_count, sum(zeros) / nullif(sum(entries), 0) AS implicit_share,
    median(ratings::DOUBLE) AS median_ratings, avg(own_mean) AS avg_reader_rating
FROM activity
GROUP BY ALL
