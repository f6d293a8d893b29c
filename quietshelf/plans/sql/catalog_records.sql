-- Catalog records and their later updates, under the same row rules.
WITH raw AS (
    SELECT *, false AS is_update FROM catalog_books
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM catalog_updates
)
SELECT * FROM {{screened_records}}
