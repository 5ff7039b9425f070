-- break_context: reference statement in DuckDB SQL over the input tables as views.
, events AS (
    SELECT scheme_code, nav_date AS event_date FROM returns
    WHERE scheme_code IN (SELECT scheme_code FROM excluded) AND abs(daily_return) > 0.25)
SELECT e.scheme_code, e.event_date, r.nav_date, r.previous_nav, r.nav, r.daily_return
FROM events e JOIN returns r
  ON r.scheme_code = e.scheme_code
 AND r.nav_date BETWEEN e.event_date - INTERVAL 3 DAY AND e.event_date + INTERVAL 3 DAY
