-- nav_break_stream_alerts: reference statement in DuckDB SQL over the input tables as views.
WITH dummy AS (SELECT 1), v AS (
    SELECT scheme_code, date, CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav FROM nav_history WHERE CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END > 0
    QUALIFY row_number() OVER (PARTITION BY scheme_code, date ORDER BY published_at DESC, CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END DESC) = 1),
p AS (
    SELECT scheme_code, date AS nav_date, lag(date) OVER w AS previous_nav_date, lag(nav) OVER w AS previous_nav, nav
    FROM v WINDOW w AS (PARTITION BY scheme_code ORDER BY date)),
r AS (SELECT *, nav::DOUBLE / previous_nav::DOUBLE AS ratio FROM p WHERE previous_nav IS NOT NULL)
SELECT scheme_code, nav_date, previous_nav_date, previous_nav, nav, ratio,
       CASE WHEN ratio BETWEEN 8 AND 12 THEN 'x10' WHEN ratio BETWEEN 80 AND 120 THEN 'x100'
            WHEN ratio BETWEEN 0.08 AND 0.125 THEN '/10' WHEN ratio BETWEEN 0.008 AND 0.0125 THEN '/100' END AS break_type
FROM r WHERE ratio BETWEEN 8 AND 12 OR ratio BETWEEN 80 AND 120 OR ratio BETWEEN 0.08 AND 0.125
          OR ratio BETWEEN 0.008 AND 0.0125
