SELECT DISTINCT event_id, user_id, {{normal_isbn isbn}} AS isbn_clean, book_rating,
    {{utc rated_at}} AS rated_at, {{utc received_at}} AS received_at
FROM rating_feed
WHERE book_rating > 0 AND isbn_clean IS NOT NULL
