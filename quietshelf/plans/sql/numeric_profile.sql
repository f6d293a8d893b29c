WITH statistics AS {{community_ratings}},
series (source_name, column_name, numbers) AS (
    SELECT 'catalog_books', 'average_rating', list({{number average_rating}}) FROM catalog_books
    UNION ALL SELECT 'catalog_books', 'num_pages', list({{number num_pages}}) FROM catalog_books
    UNION ALL SELECT 'catalog_books', 'ratings_count', list({{number ratings_count}})
    FROM catalog_books
    UNION ALL SELECT 'readers', 'age', list({{number age}}) FROM readers
    UNION ALL SELECT 'community_ratings', 'bc_rating_avg', list(bc_rating_avg)
    FROM statistics
    UNION ALL SELECT 'community_ratings', 'bc_rating_count', list(bc_rating_count)
    FROM statistics
    UNION ALL SELECT 'community_ratings', 'bc_rating_stddev', list(bc_rating_stddev)
    FROM statistics
    UNION ALL SELECT 'community_ratings', 'bc_rating_median', list(bc_rating_median)
    FROM statistics
    UNION ALL SELECT 'community_ratings', 'bc_rating_normalized', list(bc_rating_normalized)
    FROM statistics
)
SELECT source_name, column_name, count(x) AS value_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT source_name, column_name, unnest(coalesce(numbers, [NULL])) AS x FROM series)
GROUP BY ALL
