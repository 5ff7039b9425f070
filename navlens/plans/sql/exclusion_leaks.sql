-- exclusion_leaks: reference statement in DuckDB SQL over the input tables as views.
SELECT count(DISTINCT scheme_code) AS leaked_schemes, count(DISTINCT scheme_code) = 0 AS passed
FROM clean_analytics WHERE scheme_code IN (SELECT scheme_code FROM excluded)
