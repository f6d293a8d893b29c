WITH records AS {{book_record_keys}}, owners AS (
    SELECT DISTINCT work_source, work_order, unnest(editions) AS edition
    FROM {{work_clusters}}
    JOIN records USING (source_name, source_order)
)
SELECT work_source, work_order, title, count(DISTINCT edition) AS edition_count,
    count(*) AS rating_count, avg(book_rating) / 2 AS work_rating
FROM {{clean_ratings}}
JOIN owners ON edition = {{edition isbn_clean}}
JOIN records ON source_name = work_source AND source_order = work_order
GROUP BY ALL
HAVING count(*) >= 10
