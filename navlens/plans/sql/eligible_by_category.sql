-- eligible_by_category: reference statement in DuckDB SQL over the input tables as views.
SELECT category_group_clean, count(DISTINCT scheme_code) AS eligible_schemes
FROM scheme_master WHERE is_active AND lower(scheme_plan) = 'direct' AND lower(scheme_option) = 'growth'
GROUP BY category_group_clean
