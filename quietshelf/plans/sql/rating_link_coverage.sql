SELECT in_catalog, in_community_books, known_reader,
    count(*) AS rating_count, count(DISTINCT isbn_clean) AS isbn_count
FROM (
    SELECT isbn_clean,
        (isbn_clean IN (SELECT isbn FROM {{clean_catalog}})) IS TRUE AS in_catalog,
        (isbn_clean IN (SELECT isbn_clean FROM {{clean_community_books}})) IS TRUE
            AS in_community_books,
        (user_id IN (SELECT user_id FROM readers)) IS TRUE AS known_reader
    FROM {{clean_ratings}}
)
GROUP BY ALL
