-- Every record of both book lists with the keys through which it links to others.
WITH records AS (
    SELECT 'catalog_books' AS source_name, source_order, title, authors, [isbn, isbn13] AS isbns
    FROM catalog_books
    UNION ALL
    SELECT 'community_books', source_order, book_title, book_author, [isbn] FROM community_books
)
SELECT source_name, source_order, title,
    [
        key FOR key IN [{{edition normal}} FOR normal IN [{{normal_isbn raw}} FOR raw IN isbns]]
        IF length(key) = 9 AND key <> '000000000'
    ] AS editions,
    {{title_stem title}} || '/' || {{author_stem authors}} AS name
FROM records
