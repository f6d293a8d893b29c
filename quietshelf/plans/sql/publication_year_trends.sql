WITH dated AS (
    SELECT *, [try_cast(part AS INTEGER) FOR part IN string_split(publication_date, '/')] AS parts
    FROM {{clean_catalog}}
)
SELECT
    CASE WHEN regexp_full_match(publication_date, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}')
        AND parts[3] > 0
        THEN year(try(make_date(parts[3], parts[1], parts[2])))::INTEGER
    END AS publication_year,
    count(*) AS book_count, count(c.isbn) AS rated_count, avg(goodreads_rating) AS avg_rating,
    avg(bc_rating_normalized) AS avg_bc_rating,
    avg(goodreads_rating * {{visibility goodreads_review_count}}) AS avg_engagement
FROM dated b
LEFT JOIN {{community_ratings}} c ON b.isbn = c.isbn
GROUP BY 1
