SELECT line_id,
    try_cast(regexp_extract({{field 'User-ID'}}, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS user_id,
    {{field 'ISBN'}} AS isbn,
    try_cast(regexp_extract({{field 'Book-Rating'}}, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS book_rating
FROM {{loaded_lines}}
WHERE file_kind = 'ratings' AND list_has_all(header, ['ISBN', 'Book-Rating'])
