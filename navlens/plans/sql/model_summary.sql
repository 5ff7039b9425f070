-- model_summary: reference statement in DuckDB SQL over the input tables as views.
SELECT (SELECT count(DISTINCT scheme_code) FROM scheme_master) AS schemes,
       (SELECT count(DISTINCT scheme_code) FROM scheme_master WHERE is_active) AS active_schemes,
       (SELECT count(*) FROM nav_history) AS price_rows
