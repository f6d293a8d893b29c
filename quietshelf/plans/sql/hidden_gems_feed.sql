SELECT book_key, title, authors, community_rating, goodreads_review_count
FROM {{dashboard_export}}
WHERE book_category = 'Hidden Gem'
