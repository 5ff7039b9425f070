-- nesting_check: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, scheme_name, return_1y, cagr_3y, cagr_5y,
       CASE WHEN cagr_5y IS NOT NULL AND (cagr_3y IS NULL OR return_1y IS NULL) THEN '5Y without 3Y or 1Y'
            ELSE '3Y without 1Y' END AS violation
FROM enriched
WHERE (cagr_5y IS NOT NULL AND (cagr_3y IS NULL OR return_1y IS NULL))
   OR (cagr_3y IS NOT NULL AND return_1y IS NULL)
