-- direct_regular_comparison: reference statement in DuckDB SQL over the input tables as views.
SELECT category_group_clean, category, category_sub,
       count(DISTINCT scheme_code) FILTER (WHERE scheme_plan = 'Direct') AS direct_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE scheme_plan = 'Regular') AS regular_schemes,
       avg(cagr_3y) FILTER (WHERE scheme_plan = 'Direct') AS avg_direct_3y_cagr,
       avg(cagr_3y) FILTER (WHERE scheme_plan = 'Regular') AS avg_regular_3y_cagr,
       median(cagr_3y) FILTER (WHERE scheme_plan = 'Direct') AS median_direct_3y_cagr,
       median(cagr_3y) FILTER (WHERE scheme_plan = 'Regular') AS median_regular_3y_cagr
FROM perf_b WHERE cagr_3y IS NOT NULL GROUP BY category_group_clean, category, category_sub
