SELECT 'books_read' AS metric, count(*) AS value FROM community_books
UNION ALL SELECT 'ratings_read', count(*) FROM reader_ratings
UNION ALL SELECT 'readers_read', count(*) FROM readers
UNION ALL SELECT 'books_valid', count(*) FROM {{clean_community_books}}
UNION ALL SELECT 'ratings_explicit', count(*) FROM reader_ratings WHERE book_rating > 0
UNION ALL SELECT 'ratings_valid', count(*) FROM {{clean_ratings}}
UNION ALL SELECT 'books_rated', count(DISTINCT isbn_clean) FROM {{clean_ratings}}
UNION ALL SELECT 'readers_uk', count(*) FROM {{clean_readers}} WHERE is_uk
UNION ALL SELECT 'community_ratings', count(*) FROM {{community_ratings}}
UNION ALL SELECT 'clean_readers', count(*) FROM {{clean_readers}}
UNION ALL SELECT 'demographic_ratings', count(*) FROM {{demographic_ratings}}
UNION ALL SELECT 'enriched_ratings', count(*) FROM {{enriched_ratings}}
