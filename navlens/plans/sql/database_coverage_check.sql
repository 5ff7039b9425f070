-- database_coverage_check: reference statement in DuckDB SQL over the input tables as views.
SELECT u.category_group_clean, count(DISTINCT u.scheme_code) AS scheme_count,
       count(n.scheme_code) AS nav_rows, min(n.date) AS first_nav_date, max(n.date) AS last_nav_date
FROM universe u LEFT JOIN nav_history n ON n.scheme_code = u.scheme_code
GROUP BY u.category_group_clean
