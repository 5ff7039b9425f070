-- calendar_year_ranks: reference statement in DuckDB SQL over the input tables as views.
, annual AS (
    SELECT scheme_code, year(nav_date)::BIGINT AS year,
           arg_max(nav, nav_date)::DOUBLE / arg_min(nav, nav_date)::DOUBLE - 1 AS annual_return
    FROM clean GROUP BY scheme_code, year(nav_date))
SELECT year, scheme_code, scheme_name, amc, category_group_clean, category, annual_return,
       count(*) OVER (PARTITION BY year, category_group_clean, category) AS category_schemes,
       rank() OVER (PARTITION BY year, category_group_clean, category ORDER BY annual_return DESC) AS category_rank
FROM annual JOIN universe USING (scheme_code)
