WITH raw (source_column, value) AS (
    SELECT 'catalog_books.isbn', isbn FROM catalog_books
    UNION ALL SELECT 'catalog_books.isbn13', isbn13 FROM catalog_books
    UNION ALL SELECT 'community_books.isbn', isbn FROM community_books
    UNION ALL SELECT 'reader_ratings.isbn', isbn FROM reader_ratings
), spelled AS (
    SELECT *, {{normal_isbn value}} AS normal,
        [if(letter = 'X', 10, ascii(letter) - 48) FOR letter IN string_split(normal, '')] AS digits
    FROM raw
)
SELECT source_column,
    CASE
        WHEN value IS NULL THEN 'missing'
        WHEN normal IS NULL THEN 'bad_length'
        WHEN regexp_full_match(normal, '[0-9]{9}[0-9X]') THEN if(
            list_sum([digits[i] * (11 - i) FOR i IN range(1, 11)]) % 11 = 0,
            'isbn10', 'bad_check_digit'
        )
        WHEN regexp_full_match(normal, '[0-9]{13}') THEN if(
            list_sum([digits[i] * if(i % 2 = 1, 1, 3) FOR i IN range(1, 14)]) % 10 = 0,
            'isbn13', 'bad_check_digit'
        )
        ELSE 'other'
    END AS isbn_class,
    count(*) AS row_count,
    count(*) FILTER (normal <> value) AS respelled_count
FROM spelled
GROUP BY 1, 2
