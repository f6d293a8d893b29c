SELECT source_order, {{normal_isbn isbn}} AS isbn_clean,
    book_title, book_author, year_of_publication, publisher
FROM community_books
WHERE isbn_clean IS NOT NULL
