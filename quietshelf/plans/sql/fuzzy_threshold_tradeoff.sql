WITH tied_for_best AS (
    SELECT *, {{edition isbn}} AS own_edition, {{edition isbn_clean}} AS listed_edition
    FROM {{title_pairs}}
    QUALIFY rank() OVER (PARTITION BY book_key ORDER BY edits / longer) = 1
), best AS (
    SELECT *,
        own_edition IN (SELECT {{edition isbn_clean}} FROM {{clean_community_books}}) AS listed
    FROM tied_for_best
)
SELECT threshold_percent,
    count(DISTINCT book_key) AS matched_books,
    count(DISTINCT book_key) FILTER (listed) AS checkable_books,
    count(DISTINCT book_key) FILTER (own_edition = listed_edition) AS confirmed_books,
    matched_books / (SELECT nullif(count(*), 0) FROM {{clean_catalog}}) AS coverage,
    confirmed_books / nullif(checkable_books, 0) AS accuracy
FROM unnest([70, 75, 80, 85, 90, 95, 100]) t (threshold_percent)
LEFT JOIN best ON 100 * (longer - edits) >= threshold_percent * longer
GROUP BY threshold_percent
