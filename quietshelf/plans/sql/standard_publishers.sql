SELECT raw_publisher, publisher, is_uk_publisher, count(*) AS row_count
FROM {{catalog_records}}
WHERE NOT is_update
GROUP BY ALL
