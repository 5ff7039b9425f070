-- largest_moves: reference statement in DuckDB SQL over the input tables as views.
, top AS (
    SELECT scheme_code FROM returns WHERE abs(daily_return) > 0.02
    ORDER BY abs(daily_return) DESC, scheme_code LIMIT 1)
SELECT row_number() OVER (ORDER BY abs(daily_return) DESC, nav_date) AS position, scheme_code, nav_date,
       previous_nav, nav, daily_return
FROM returns WHERE scheme_code IN (SELECT scheme_code FROM top) AND abs(daily_return) > 0.02
ORDER BY abs(daily_return) DESC, nav_date LIMIT 10
