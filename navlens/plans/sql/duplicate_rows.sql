-- duplicate_rows: reference statement in DuckDB SQL over the input tables as views.
SELECT 'nav_history' AS table_name, (SELECT count(*) FROM nav_history) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history)) AS distinct_rows,
       (SELECT count(*) FROM nav_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history)) AS repeated_rows
UNION ALL
SELECT 'scheme_master', (SELECT count(*) FROM scheme_master),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_master)),
       (SELECT count(*) FROM scheme_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_master))
