SELECT book_key, title, publisher, bc_rating, bc_rating_count,
    bc_rating - 1.645 * bc_rating_stddev / 2 / sqrt(bc_rating_count) AS rating_floor,
    rating_floor >= 4 AS is_certain
FROM {{hidden_gems}}
