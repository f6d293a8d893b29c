WITH repairs AS (
    SELECT *, {{reread book_title}} AS title_fix, {{reread book_author}} AS author_fix
    FROM community_books
)
SELECT source_order,
    coalesce(title_fix, book_title) AS book_title,
    coalesce(author_fix, book_author) AS book_author,
    title_fix IS NOT NULL AS title_repaired,
    author_fix IS NOT NULL AS author_repaired
FROM repairs
WHERE title_repaired OR author_repaired
