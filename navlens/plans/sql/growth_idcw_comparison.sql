-- growth_idcw_comparison: reference statement in DuckDB SQL over the input tables as views.
SELECT category_group_clean,
       count(DISTINCT scheme_code) FILTER (WHERE scheme_option = 'Growth') AS growth_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE scheme_option = 'IDCW') AS idcw_schemes,
       avg(cagr_3y) FILTER (WHERE scheme_option = 'Growth') AS avg_growth_3y_cagr,
       avg(cagr_3y) FILTER (WHERE scheme_option = 'IDCW') AS avg_idcw_3y_cagr
FROM perf_b WHERE cagr_3y IS NOT NULL GROUP BY category_group_clean
