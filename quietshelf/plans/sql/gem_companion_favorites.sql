WITH fans AS (
    SELECT user_id, isbn_clean AS book, count(*) OVER (PARTITION BY isbn_clean) AS fan_count
    FROM {{clean_ratings}}
    WHERE book_rating >= 8 AND user_id IS NOT NULL
    GROUP BY user_id, isbn_clean
), pairs AS (
    SELECT g.book AS gem_isbn, f.book AS favorite_isbn, count(*) AS shared_fans,
        count(*) / (g.fan_count + f.fan_count - count(*)) AS overlap
    FROM fans g
    JOIN fans f ON g.user_id = f.user_id
    WHERE g.book IN (SELECT isbn FROM {{hidden_gems}})
        AND f.book IN (SELECT isbn FROM {{master_dataset}} WHERE book_category = 'Popular Favorite')
    GROUP BY g.book, f.book, g.fan_count, f.fan_count
    HAVING count(*) >= 2
)
SELECT gem_isbn,
    row_number() OVER (PARTITION BY gem_isbn ORDER BY overlap DESC, favorite_isbn)::INTEGER
        AS companion_rank,
    favorite_isbn, shared_fans, overlap
FROM pairs
QUALIFY companion_rank <= 3
