-- nav_restatement_report: reference statement in DuckDB SQL over the input tables as views.
WITH typed AS (
    SELECT scheme_code, date AS nav_date, published_at,
           CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav
    FROM nav_history),
changed AS (
    SELECT scheme_code, nav_date, count(DISTINCT nav) AS nav_values, arg_min(nav, (published_at, -nav)) AS first_nav,
           arg_max(nav, (published_at, nav)) AS final_nav, min(published_at) AS first_published_at,
           max(published_at) AS last_published_at
    FROM typed WHERE nav > 0 GROUP BY scheme_code, nav_date HAVING count(DISTINCT nav) > 1)
SELECT *, final_nav::DOUBLE / first_nav::DOUBLE - 1 AS relative_change FROM changed
