SELECT *,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, label)::INTEGER
        AS label_rank
FROM (
    SELECT 'age_group' AS column_name, age_group AS label, count(*) AS row_count
    FROM {{clean_readers}}
    GROUP BY age_group
    UNION ALL
    SELECT 'book_category', book_category, count(*) FROM {{master_dataset}} GROUP BY book_category
)
