-- Scope and scores for a relation named joined (books with statistics) that the caller defines.
SELECT book_key, isbn, title, authors, goodreads_rating, goodreads_review_count, page_count,
    publisher, is_uk_publisher,
    bc_rating_normalized AS bc_rating, bc_rating_count, bc_rating_stddev,
    bc_rating - goodreads_rating AS rating_gap,
    CASE
        WHEN bc_rating >= 4 AND goodreads_review_count < 500 THEN 'Hidden Gem'
        WHEN bc_rating >= 4 AND goodreads_review_count >= 500 THEN 'Popular Favorite'
        WHEN bc_rating < 3 THEN 'Underperformer'
        ELSE 'Average'
    END AS book_category,
    goodreads_rating * {{visibility goodreads_review_count}} AS engagement_score
FROM joined
WHERE is_uk_publisher OR bc_rating_count IS NOT NULL
