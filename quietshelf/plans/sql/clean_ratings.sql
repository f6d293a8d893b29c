SELECT user_id, isbn, book_rating, {{normal_isbn isbn}} AS isbn_clean
FROM reader_ratings
WHERE book_rating > 0 AND isbn_clean IS NOT NULL
