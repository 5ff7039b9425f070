-- break_type_summary: reference statement in DuckDB SQL over the input tables as views.
SELECT break_type, count(*) AS events, count(DISTINCT scheme_code) AS schemes FROM breaks GROUP BY break_type
