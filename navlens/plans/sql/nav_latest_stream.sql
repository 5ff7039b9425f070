-- nav_latest_stream: reference statement in DuckDB SQL over the input tables as views.
WITH dummy AS (SELECT 1), v AS (
    SELECT scheme_code, date, CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav, published_at FROM nav_history WHERE CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END > 0)
SELECT scheme_code, arg_max(date, (date, published_at, nav)) AS latest_nav_date,
       arg_max(nav, (date, published_at, nav)) AS latest_nav,
       arg_max(published_at, (date, published_at, nav)) AS published_at,
       count(DISTINCT date) AS price_dates
FROM v GROUP BY scheme_code
