-- suspect_schemes: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, count(*) AS extreme_moves, max(abs(daily_return)) AS largest_move
FROM returns WHERE abs(daily_return) > 0.25 GROUP BY scheme_code
ORDER BY largest_move DESC, scheme_code LIMIT 30
