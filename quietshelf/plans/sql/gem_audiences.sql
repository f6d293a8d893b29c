SELECT book_key, title, bc_rating, count(age_group) OVER (PARTITION BY book_key) AS group_count,
    age_group AS best_age_group, rating_avg AS group_rating, rating_count AS group_votes
FROM {{hidden_gems}} g
LEFT JOIN {{demographic_ratings}} d ON g.isbn = d.isbn AND d.age_group <> 'Unknown'
QUALIFY row_number() OVER (
    PARTITION BY book_key ORDER BY rating_avg DESC, rating_count DESC, age_group
) = 1
