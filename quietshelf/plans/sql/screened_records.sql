-- The row rules of the catalog, applied to a relation named raw that the caller defines.
WITH named AS (
    SELECT * REPLACE (
            coalesce({{normal_isbn isbn13}}, {{normal_isbn isbn}}) AS isbn,
            CASE
                WHEN publisher IS NULL THEN 'Unknown'
                WHEN upper(publisher) LIKE '%PENGUIN%' THEN 'PENGUIN'
                WHEN upper(publisher) LIKE '%BLOOMSBURY%' THEN 'BLOOMSBURY'
                WHEN upper(publisher) LIKE '%HARPER%' THEN 'HARPERCOLLINS'
                WHEN upper(publisher) LIKE '%MACMILLAN%' THEN 'MACMILLAN'
                WHEN upper(publisher) LIKE '%ORION%' THEN 'ORION'
                WHEN upper(publisher) LIKE '%FABER%' THEN 'FABER'
                WHEN regexp_matches(upper(publisher), 'RANDOM ?HOUSE') THEN 'RANDOM HOUSE'
                ELSE {{strip publisher}}
            END AS publisher
        ),
        publisher AS raw_publisher,
        {{number average_rating}} AS goodreads_rating,
        {{number num_pages}} AS pages
    FROM raw
)
SELECT *,
    CASE
        WHEN isbn IS NOT NULL THEN isbn
        WHEN {{strip title}} <> '' AND {{strip authors}} <> ''
            THEN 'COMP_' || left({{squeeze title}}, 30)
                || '_' || left({{squeeze split_part(authors, ',', 1)}}, 20)
    END AS book_key,
    coalesce(goodreads_rating BETWEEN 0 AND 5, false) AS has_valid_rating,
    coalesce(try_cast(trunc({{number ratings_count}}) AS BIGINT), 0) AS goodreads_review_count,
    CASE WHEN pages BETWEEN 10 AND 2000 THEN pages END AS page_count,
    language_code AS language,
    regexp_matches(
        upper(publisher),
        'PENGUIN|BLOOMSBURY|HARPERCOLLINS|MACMILLAN|ORION|FABER|CANONGATE|HACHETTE UK'
    ) AS is_uk_publisher
FROM named
