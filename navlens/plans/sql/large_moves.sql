-- large_moves: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, nav_date, previous_nav, nav, daily_return, round(daily_return * 100, 1) AS return_pct
FROM returns WHERE scheme_code IN (SELECT scheme_code FROM excluded) AND abs(daily_return) > 0.25
