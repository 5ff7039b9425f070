-- excluded_schemes: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, count(*) AS breaks, min(nav_date) AS first_break_date FROM breaks GROUP BY scheme_code
