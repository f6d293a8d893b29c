SELECT book_key, goodreads_rating, community_rating, goodreads_review_count, book_category,
    has_community_rating
FROM {{dashboard_export}}
