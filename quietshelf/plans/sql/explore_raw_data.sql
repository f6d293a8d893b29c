WITH sizes AS (
    SELECT 'catalog_books' AS source_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (source_order)))
    FROM catalog_books
    UNION ALL BY NAME
    SELECT 'community_books' AS source_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (source_order)))
    FROM community_books
    UNION ALL BY NAME
    SELECT 'reader_ratings' AS source_name, count(*) AS row_count, count(COLUMNS(*))
    FROM reader_ratings
    UNION ALL BY NAME
    SELECT 'readers' AS source_name, count(*) AS row_count, count(COLUMNS(*))
    FROM readers
)
SELECT source_name, column_name,
    CASE column_name WHEN 'user_id' THEN 'bigint' WHEN 'book_rating' THEN 'int' ELSE 'string' END
        AS data_type,
    row_count, row_count - filled AS missing_count
FROM (
    UNPIVOT sizes ON COLUMNS(* EXCLUDE (source_name, row_count)) INTO NAME column_name VALUE filled
)
