-- overview_kpis: reference statement in DuckDB SQL over the input tables as views.
SELECT count(*) AS schemes, count(DISTINCT amc) AS amcs, avg(cagr_3y) AS avg_cagr_3y,
       avg(maximum_drawdown) AS avg_max_drawdown FROM dashboard
