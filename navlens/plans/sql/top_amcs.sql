-- top_amcs: reference statement in DuckDB SQL over the input tables as views.
, amcs AS (
    SELECT amc, count(DISTINCT scheme_code) AS total_schemes,
           count(DISTINCT scheme_code) FILTER (WHERE is_active) AS active_schemes,
           median(cagr_3y) AS median_3y_cagr, avg(cagr_3y) AS average_3y_cagr,
           stddev_samp(cagr_3y) AS cagr_consistency_spread
    FROM investor WHERE cagr_3y IS NOT NULL GROUP BY amc)
SELECT row_number() OVER (ORDER BY median_3y_cagr DESC NULLS LAST, amc) AS position, amc, total_schemes,
       active_schemes, median_3y_cagr, average_3y_cagr, cagr_consistency_spread
FROM amcs WHERE active_schemes > 0 ORDER BY median_3y_cagr DESC NULLS LAST, amc LIMIT 20
