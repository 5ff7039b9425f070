-- referential_match: reference statement in DuckDB SQL over the input tables as views.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE scheme_code IN (SELECT scheme_code FROM scheme_master)) AS matched_rows,
       count(*) FILTER (WHERE scheme_code NOT IN (SELECT scheme_code FROM scheme_master)) AS unmatched_rows
FROM nav_history
