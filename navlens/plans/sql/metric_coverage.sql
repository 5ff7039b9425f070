-- metric_coverage: reference statement in DuckDB SQL over the input tables as views.
SELECT count(*) AS schemes, count(cagr_3y) AS with_cagr_3y, count(cagr_5y) AS with_cagr_5y,
       count(cagr_since_inception) AS with_cagr_since_inception, count(annualized_volatility) AS with_volatility,
       count(maximum_drawdown) AS with_drawdown FROM investor
