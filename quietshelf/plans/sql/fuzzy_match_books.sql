SELECT book_key, isbn_clean AS matched_isbn, book_title AS matched_title,
    1 - edits / longer AS similarity
FROM {{title_pairs}}
WHERE 20 * edits <= 3 * longer
QUALIFY row_number() OVER (
    PARTITION BY book_key ORDER BY edits / longer, isbn_clean, source_order
) = 1
