WITH records AS (
    SELECT 0 AS list, source_order, {{normal_isbn isbn13}} AS long_form,
        {{normal_isbn isbn}} AS short_form, title, authors, publisher,
        CASE WHEN regexp_full_match(publication_date, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}')
            THEN year(try_strptime(publication_date, '%m/%d/%Y'))
        END AS year
    FROM catalog_books
    UNION ALL
    SELECT 1, source_order, NULL, {{normal_isbn isbn}}, book_title, book_author, publisher,
        CASE WHEN regexp_full_match(year_of_publication, '[0-9]{4}')
            THEN try_cast(year_of_publication AS INTEGER)
        END
    FROM community_books
), keyed AS (
    SELECT list, source_order,
        [
            k FOR k IN [{{edition long_form}}, {{edition short_form}}]
            IF length(k) = 9 AND k <> '000000000'
        ][1] AS edition_key,
        nullif({{strip title}}, '') AS title, nullif({{strip authors}}, '') AS authors,
        nullif({{strip publisher}}, '') AS publisher, nullif(year, 0)::INTEGER AS year
    FROM records
)
SELECT edition_key,
    any_value(title ORDER BY list, source_order) AS title,
    any_value(authors ORDER BY list, source_order) AS authors,
    any_value(publisher ORDER BY list, source_order) AS publisher,
    any_value(year ORDER BY list, source_order) AS publication_year,
    count(*) FILTER (list = 0) AS catalog_rows, count(*) FILTER (list = 1) AS community_rows
FROM keyed
WHERE edition_key IS NOT NULL
GROUP BY edition_key
