-- amc_analytics: reference statement in DuckDB SQL over the input tables as views.
SELECT amc, count(DISTINCT scheme_code) AS total_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE is_active) AS active_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE category_group_clean = 'Equity Scheme') AS equity_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE category_group_clean = 'Debt Scheme') AS debt_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE category_group_clean = 'Hybrid Scheme') AS hybrid_schemes,
       count(DISTINCT scheme_code) FILTER (WHERE category_group_clean = 'Other Scheme') AS other_schemes,
       avg(cagr_3y) AS average_3y_cagr, median(cagr_3y) AS median_3y_cagr,
       avg(annualized_volatility) AS average_volatility, avg(maximum_drawdown) AS average_maximum_drawdown,
       stddev_samp(cagr_3y) AS cagr_consistency_spread
FROM investor WHERE cagr_3y IS NOT NULL GROUP BY amc
