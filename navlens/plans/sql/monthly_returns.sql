-- monthly_returns: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, date_trunc('month', nav_date)::DATE AS month, arg_min(nav, nav_date) AS beginning_nav,
       arg_max(nav, nav_date) AS ending_nav,
       arg_max(nav, nav_date)::DOUBLE / arg_min(nav, nav_date)::DOUBLE - 1 AS monthly_return
FROM clean GROUP BY scheme_code, date_trunc('month', nav_date)
