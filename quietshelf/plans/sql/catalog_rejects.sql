SELECT source_order, book_key,
    CASE
        WHEN book_key IS NULL THEN 'no_key'
        WHEN NOT has_valid_rating THEN 'bad_rating'
        ELSE 'duplicate'
    END AS reason,
    min(source_order) FILTER (book_key IS NOT NULL AND has_valid_rating)
        OVER (PARTITION BY book_key) AS kept_source_order,
    title, average_rating
FROM {{catalog_records}}
WHERE NOT is_update
QUALIFY source_order IS DISTINCT FROM kept_source_order
