-- amc_landscape: reference statement in DuckDB SQL over the input tables as views.
SELECT amc, count(*) AS schemes, avg(cagr_3y) AS avg_cagr_3y,
       rank() OVER (ORDER BY count(*) DESC) AS scheme_rank
FROM dashboard GROUP BY amc
