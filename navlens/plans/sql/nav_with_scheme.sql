-- nav_with_scheme: reference statement in DuckDB SQL over the input tables as views.
SELECT n.scheme_code, n.date AS nav_date, CASE WHEN regexp_full_match(regexp_replace(n.nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(n.nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav, c.scheme_name, c.amc,
       c.category_group_clean, c.scheme_plan, c.scheme_option
FROM nav_history n JOIN (SELECT DISTINCT * FROM scheme_master) c ON c.scheme_code = n.scheme_code
