WITH kinds (file_kind, wanted, required) AS (
    VALUES
        ('catalog', [
            'title', 'authors', 'average_rating', 'isbn', 'isbn13', 'language_code', 'num_pages',
            'ratings_count', 'publication_date', 'publisher'
        ], []),
        ('community_books',
            ['ISBN', 'Book-Title', 'Book-Author', 'Year-Of-Publication', 'Publisher'],
            ['ISBN']),
        ('ratings', ['User-ID', 'ISBN', 'Book-Rating'], ['ISBN', 'Book-Rating']),
        ('readers', ['User-ID', 'Location', 'Age'], [])
), files AS (
    SELECT file_kind, file_name,
        coalesce(any_value(header), []) AS names,
        count(*) FILTER (NOT is_header) AS data_lines,
        count(*) FILTER (len(fields) > len(header)) AS long_lines,
        count(*) FILTER (len(fields) < len(header)) AS short_lines
    FROM (SELECT DISTINCT file_kind, file_name FROM file_lines)
    LEFT JOIN {{split_lines}} USING (file_kind, file_name)
    GROUP BY file_kind, file_name
)
SELECT file_kind, file_name, data_lines,
    if(list_has_all(names, required), data_lines - long_lines, 0) AS loaded_lines,
    long_lines, short_lines,
    coalesce(
        array_to_string(list_sort([name FOR name IN wanted IF NOT list_contains(names, name)]), ','),
        ''
    ) AS absent_columns,
    NOT list_has_all(names, required) AS refused
FROM files
JOIN kinds USING (file_kind)
