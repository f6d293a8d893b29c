SELECT 'books' AS table_name, count(*) AS row_count, count(DISTINCT book_key) AS key_count
FROM {{clean_catalog}}
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM {{clean_readers}}
UNION ALL SELECT 'community_ratings', count(*), count(DISTINCT isbn) FROM {{community_ratings}}
UNION ALL SELECT 'demographic_ratings', count(*), count(DISTINCT (isbn, age_group))
FROM {{demographic_ratings}}
UNION ALL SELECT 'master', count(*), count(DISTINCT book_key) FROM {{master_dataset}}
