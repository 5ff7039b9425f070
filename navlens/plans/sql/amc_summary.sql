-- amc_summary: reference statement in DuckDB SQL over the input tables as views.
SELECT amc, count(*) AS scheme_count, avg(return_1y) AS avg_return_1y,
       avg(cagr_3y) AS avg_cagr_3y, avg(cagr_5y) AS avg_cagr_5y, avg(annualized_volatility) AS avg_volatility,
       avg(maximum_drawdown) AS avg_max_drawdown, sum(aaum_cr_quarterly_avg) AS total_aum_cr
FROM clean_analytics GROUP BY amc
