WITH master AS {{master_dataset}}
SELECT 'Total Books' AS metric, count(*)::DOUBLE AS value FROM master
UNION ALL SELECT 'Books with Community Ratings', count(bc_rating) FROM master
UNION ALL SELECT 'UK Publisher Books', count(*) FROM master WHERE is_uk_publisher
UNION ALL SELECT 'Average Goodreads Rating', avg(goodreads_rating) FROM master
UNION ALL SELECT 'Average Community Rating', avg(bc_rating) FROM master
UNION ALL SELECT 'Books with Rating Gap > 0.5', count(*) FROM master WHERE rating_gap > 0.5
UNION ALL SELECT 'Hidden Gems Identified', count(*) FROM {{hidden_gems}}
