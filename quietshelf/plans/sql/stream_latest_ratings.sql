SELECT user_id, isbn_clean AS isbn, event_id, book_rating, rated_at,
    count(*) OVER (PARTITION BY user_id, isbn_clean) AS event_count
FROM {{stream_clean_ratings}}
WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY user_id, isbn_clean ORDER BY rated_at DESC, event_id DESC) = 1
