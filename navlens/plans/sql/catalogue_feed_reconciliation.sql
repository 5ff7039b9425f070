-- catalogue_feed_reconciliation: reference statement in DuckDB SQL over the input tables as views.
WITH priced AS (SELECT scheme_code, min(date) AS a, max(date) AS b, count(DISTINCT date) AS n FROM nav_history
                WHERE date <= DATE '2026-09-05' AND regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) > 0 GROUP BY scheme_code),
both_sides AS (SELECT DISTINCT s.scheme_code, s.is_active, coalesce(p.b >= DATE '2026-09-05' - 45, false) AS expected_active, s.is_stale,
                      coalesce(p.n, 0) IN (1, 2) AS expected_stale, s.first_date, p.a, s.last_date, p.b, coalesce(p.n, 0) AS n,
                      coalesce(s.scheme_plan = 'Direct' AND s.scheme_option = 'Growth', false) AS cohort
               FROM scheme_master s LEFT JOIN priced p ON p.scheme_code = s.scheme_code)
SELECT scheme_code, is_active, expected_active, is_stale, expected_stale, first_date, a AS feed_first_date, last_date, b AS feed_last_date,
       n AS price_dates, CASE WHEN cohort AND expected_active AND NOT is_active THEN 'enters'
                              WHEN cohort AND NOT expected_active AND is_active THEN 'leaves' END AS cohort_effect
FROM both_sides
