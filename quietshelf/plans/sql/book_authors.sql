-- Each cleaned book with each of its authors, once.
SELECT DISTINCT book_key, {{strip piece}} AS author
FROM (SELECT book_key, unnest(string_split(authors, '/')) AS piece FROM {{clean_catalog}})
WHERE author <> ''
