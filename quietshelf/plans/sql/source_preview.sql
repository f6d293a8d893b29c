SELECT source_name,
    row_number() OVER (PARTITION BY source_name ORDER BY source_order)::INTEGER AS row_no,
    source_order, isbn, title, authors, publisher
FROM (
    SELECT 'catalog_books' AS source_name, source_order, isbn, title, authors, publisher
    FROM catalog_books
    UNION ALL
    SELECT 'community_books', source_order, isbn, book_title, book_author, publisher
    FROM community_books
)
QUALIFY row_no <= 3
