SELECT line_id,
    {{field 'title'}} AS title,
    {{field 'authors'}} AS authors,
    {{field 'average_rating'}} AS average_rating,
    {{field 'isbn'}} AS isbn,
    {{field 'isbn13'}} AS isbn13,
    {{field 'language_code'}} AS language_code,
    {{field 'num_pages'}} AS num_pages,
    {{field 'ratings_count'}} AS ratings_count,
    {{field 'publication_date'}} AS publication_date,
    {{field 'publisher'}} AS publisher
FROM {{loaded_lines}}
WHERE file_kind = 'catalog'
