-- By brute force: every book with every community listing by the same author.
WITH books AS (
    SELECT book_key, isbn, {{title_stem title}} AS stem, {{author_stem authors}} AS author
    FROM {{clean_catalog}}
), listings AS (
    SELECT *, {{title_stem book_title}} AS stem, {{author_stem book_author}} AS author
    FROM {{clean_community_books}}
)
SELECT book_key, isbn, isbn_clean, source_order, book_title,
    levenshtein(b.stem, l.stem) AS edits, greatest(length(b.stem), length(l.stem)) AS longer
FROM books b
JOIN listings l USING (author)
WHERE b.stem IS NOT NULL AND l.stem IS NOT NULL
