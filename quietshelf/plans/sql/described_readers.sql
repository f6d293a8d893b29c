-- The reader rules, applied to a relation named raw that the caller defines.
SELECT *,
    CASE
        WHEN age IS NULL THEN 'Unknown'
        WHEN age < 26 THEN '18-25'
        WHEN age < 36 THEN '26-35'
        WHEN age < 51 THEN '36-50'
        WHEN age < 66 THEN '51-65'
        ELSE '66+'
    END AS age_group,
    coalesce(upper(replace({{strip string_split(location, ',')[-1]}}, 'ß', 'ss')), 'Unknown')
        AS country,
    country IN ('UK', 'UNITED KINGDOM', 'ENGLAND', 'SCOTLAND', 'WALES') AS is_uk
FROM (
    SELECT * REPLACE (CASE WHEN {{number age}} BETWEEN 10 AND 100 THEN {{number age}} END AS age)
    FROM raw
)
