SELECT 'explore_raw_data' AS output_name, 1 AS stage, count(*) AS row_count
FROM {{explore_raw_data}}
UNION ALL SELECT 'clean_catalog', 2, count(*) FROM {{clean_catalog}}
UNION ALL SELECT 'community_ratings', 3, count(*) FROM {{community_ratings}}
UNION ALL SELECT 'clean_readers', 3, count(*) FROM {{clean_readers}}
UNION ALL SELECT 'demographic_ratings', 3, count(*) FROM {{demographic_ratings}}
UNION ALL SELECT 'enriched_ratings', 3, count(*) FROM {{enriched_ratings}}
UNION ALL SELECT 'master_dataset', 4, count(*) FROM {{master_dataset}}
UNION ALL SELECT 'uk_publisher_performance', 5, count(*) FROM {{uk_publisher_performance}}
UNION ALL SELECT 'rating_comparison', 5, count(*) FROM {{rating_comparison}}
UNION ALL SELECT 'hidden_gems', 5, count(*) FROM {{hidden_gems}}
UNION ALL SELECT 'age_group_preferences', 5, count(*) FROM {{age_group_preferences}}
UNION ALL SELECT 'analysis_reports', 5, count(*) FROM {{analysis_reports}}
UNION ALL SELECT 'dashboard_export', 6, count(*) FROM {{dashboard_export}}
UNION ALL SELECT 'extract_summary', 6, count(*) FROM {{extract_summary}}
UNION ALL SELECT 'publisher_performance', 6, count(*) FROM {{publisher_performance}}
