-- top_fund_nav_slices: reference statement in DuckDB SQL over the input tables as views.
, top AS (
    SELECT scheme_code, latest_nav_date FROM investor WHERE cagr_5y IS NOT NULL
    ORDER BY cagr_5y DESC, scheme_code LIMIT 1),
ranges AS (
    SELECT scheme_code, ((latest_nav_date - INTERVAL 5 YEAR)::DATE - INTERVAL 10 DAY)::DATE AS start_date,
           (latest_nav_date - INTERVAL 5 YEAR)::DATE AS end_date FROM top
    UNION ALL
    SELECT scheme_code, (latest_nav_date - INTERVAL 10 DAY)::DATE, latest_nav_date FROM top)
SELECT r.scheme_code, r.nav_date, r.previous_nav, r.nav, r.daily_return FROM returns r
WHERE EXISTS (SELECT 1 FROM ranges g WHERE g.scheme_code = r.scheme_code
                                      AND r.nav_date BETWEEN g.start_date AND g.end_date)
