-- series_summary: reference statement in DuckDB SQL over the input tables as views.
SELECT count(*) AS rows, count(DISTINCT scheme_code) AS schemes, min(nav_date) AS first_date,
       max(nav_date) AS last_date, count(daily_return) AS non_null_returns FROM returns
