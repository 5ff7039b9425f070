-- scheme_master_profile: reference statement in DuckDB SQL over the input tables as views.
WITH dummy AS (SELECT 1), amc_counts AS (
    SELECT 'amc' AS dimension, amc AS value, count(*) AS rows FROM scheme_master GROUP BY amc
    ORDER BY rows DESC, amc NULLS FIRST LIMIT 20)
SELECT * FROM amc_counts
UNION ALL SELECT 'scheme_plan', scheme_plan, count(*) FROM scheme_master GROUP BY scheme_plan
UNION ALL SELECT 'scheme_option', scheme_option, count(*) FROM scheme_master GROUP BY scheme_option
UNION ALL SELECT 'category_group_clean', category_group_clean, count(*) FROM scheme_master GROUP BY category_group_clean
UNION ALL SELECT 'is_active', CAST(is_active AS VARCHAR), count(*) FROM scheme_master GROUP BY is_active
