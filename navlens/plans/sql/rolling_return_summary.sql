-- rolling_return_summary: reference statement in DuckDB SQL over the input tables as views.
, ends AS (
    SELECT scheme_code, nav, n, (nav_date - to_years(n))::DATE AS start_date FROM clean CROSS JOIN (VALUES (1), (3), (5)) h(n)),
periods AS (
    SELECT e.scheme_code, e.n, e.nav, s.nav AS start_nav,
           CASE e.n WHEN 1 THEN e.nav::DOUBLE / s.nav::DOUBLE ELSE pow(e.nav::DOUBLE / s.nav::DOUBLE, 1.0::DOUBLE / e.n) END - 1 AS growth
    FROM ends e ASOF JOIN clean s ON s.scheme_code = e.scheme_code AND e.start_date >= s.nav_date)
SELECT scheme_code, n::BIGINT AS horizon_years, count(*) AS periods, min(growth) AS minimum_return, avg(growth) AS mean_return,
       median(growth) AS median_return, max(growth) AS maximum_return,
       avg(CASE WHEN nav < start_nav THEN 1.0 ELSE 0.0 END) AS negative_share
FROM periods GROUP BY scheme_code, n
