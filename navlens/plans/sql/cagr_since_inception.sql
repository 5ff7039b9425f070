-- cagr_since_inception: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, first_nav_date, first_nav::DOUBLE AS first_nav, latest_nav_date,
       latest_nav::DOUBLE AS latest_nav,
       CASE WHEN date_diff('day', first_nav_date, latest_nav_date) > 0 AND latest_nav > 0 AND first_nav > 0
            THEN pow(latest_nav::DOUBLE / first_nav::DOUBLE, 365.25 / date_diff('day', first_nav_date, latest_nav_date)) - 1
       END AS cagr_since_inception
FROM endpoints
