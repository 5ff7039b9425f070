-- category_distribution: reference statement in DuckDB SQL over the input tables as views.
SELECT category_group_clean, count(*) AS schemes, count(*) FILTER (WHERE is_active) AS active_schemes,
       round(avg(cagr_3y) * 100, 2) AS average_3y_cagr_pct, round(median(cagr_3y) * 100, 2) AS median_3y_cagr_pct,
       round(avg(annualized_volatility) * 100, 2) AS average_volatility_pct
FROM investor GROUP BY category_group_clean
