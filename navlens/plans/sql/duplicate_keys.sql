-- duplicate_keys: reference statement in DuckDB SQL over the input tables as views.
SELECT 'scheme_master' AS table_name, scheme_code, NULL::DATE AS nav_date, count(*) AS occurrences
FROM scheme_master GROUP BY scheme_code HAVING count(*) > 1
UNION ALL
SELECT 'nav_history', scheme_code, date, count(*) FROM nav_history GROUP BY scheme_code, date HAVING count(*) > 1
