WITH master AS {{master_dataset}}
SELECT * FROM {{analysis_reports}}
WHERE metric NOT IN ('Books with Rating Gap > 0.5', 'Hidden Gems Identified')
UNION ALL SELECT 'Hidden Gems', count(*) FROM master WHERE book_category = 'Hidden Gem'
UNION ALL SELECT 'Popular Favorites', count(*) FROM master WHERE book_category = 'Popular Favorite'
