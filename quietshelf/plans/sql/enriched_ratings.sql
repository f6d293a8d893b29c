SELECT r.*, u.age_group, u.country, u.is_uk
FROM {{clean_ratings}} r
LEFT JOIN {{clean_readers}} u ON r.user_id = u.user_id
