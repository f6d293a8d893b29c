SELECT book_key, isbn, title, authors, goodreads_rating, goodreads_review_count,
    coalesce(bc_rating, 0) AS community_rating,
    coalesce(bc_rating_count, 0) AS community_rating_count,
    bc_rating_stddev AS rating_std_dev,
    coalesce(rating_gap, 0) AS rating_gap,
    book_category, engagement_score, publisher,
    if(is_uk_publisher, 'True', 'False') AS is_uk_publisher,
    page_count,
    community_rating > 0 AS has_community_rating,
    abs(coalesce(rating_gap, 0)) AS rating_difference_abs
FROM {{master_dataset}}
