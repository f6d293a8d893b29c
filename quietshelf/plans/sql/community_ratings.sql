WITH votes AS {{clean_ratings}}
SELECT * FROM {{rating_statistics}}
