SELECT line_id,
    {{field 'ISBN'}} AS isbn,
    {{field 'Book-Title'}} AS book_title,
    {{field 'Book-Author'}} AS book_author,
    {{field 'Year-Of-Publication'}} AS year_of_publication,
    {{field 'Publisher'}} AS publisher
FROM {{loaded_lines}}
WHERE file_kind = 'community_books' AND list_contains(header, 'ISBN')
