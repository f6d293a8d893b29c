-- Each normal ISBN with each of its genres, once.
SELECT DISTINCT *
FROM (SELECT {{normal_isbn isbn}} AS tagged_isbn, lower({{strip genre}}) AS genre FROM book_genres)
WHERE genre <> ''
