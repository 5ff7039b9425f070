-- plan_cost_comparison: reference statement in DuckDB SQL over the input tables as views.
WITH growth AS (SELECT DISTINCT scheme_code, amc, scheme_plan, trim(regexp_replace(scheme_name, '\s[-–]\s.*$', '', 's'), E' \t\n\r') AS fund_name
                FROM scheme_master WHERE scheme_option = 'Growth' AND scheme_plan IN ('Direct', 'Regular')),
valid AS (SELECT scheme_code, date AS nav_date, TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) AS price
          FROM nav_history WHERE scheme_code IN (SELECT scheme_code FROM growth) AND regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) > 0
          QUALIFY row_number() OVER (PARTITION BY scheme_code, date ORDER BY published_at DESC, price DESC) = 1),
broken AS (SELECT DISTINCT scheme_code
           FROM (SELECT scheme_code, price::DOUBLE / lag(price) OVER (PARTITION BY scheme_code ORDER BY nav_date)::DOUBLE AS x FROM valid)
           WHERE x BETWEEN 8 AND 12 OR x BETWEEN 80 AND 120 OR x BETWEEN 0.08 AND 0.125 OR x BETWEEN 0.008 AND 0.0125),
pairs AS (SELECT coalesce(d.amc, r.amc) AS amc, coalesce(d.fund_name, r.fund_name) AS fund_name, d.scheme_code AS direct_code, r.scheme_code AS regular_code
          FROM (SELECT * FROM growth WHERE scheme_plan = 'Direct') d FULL JOIN (SELECT * FROM growth WHERE scheme_plan = 'Regular') r
          ON d.amc = r.amc AND d.fund_name = r.fund_name),
common AS (SELECT p.direct_code, p.regular_code, min(a.nav_date) AS start_date, max(a.nav_date) AS end_date,
                  arg_max(a.price, a.nav_date)::DOUBLE / arg_min(a.price, a.nav_date)::DOUBLE AS d,
                  arg_max(b.price, a.nav_date)::DOUBLE / arg_min(b.price, a.nav_date)::DOUBLE AS r
           FROM pairs p JOIN valid a ON a.scheme_code = p.direct_code JOIN valid b ON b.scheme_code = p.regular_code AND b.nav_date = a.nav_date
           GROUP BY p.direct_code, p.regular_code),
rates AS (SELECT *, CASE WHEN end_date - start_date >= 365 AND direct_code NOT IN (SELECT scheme_code FROM broken)
                          AND regular_code NOT IN (SELECT scheme_code FROM broken) THEN 365.25 / (end_date - start_date) END AS power FROM common)
SELECT p.amc, p.fund_name, p.direct_code, p.regular_code, c.start_date, c.end_date, pow(d, power) - 1 AS direct_return,
       pow(r, power) - 1 AS regular_return, pow(d, power) - pow(r, power) AS yearly_gap
FROM pairs p LEFT JOIN rates c ON c.direct_code = p.direct_code AND c.regular_code = p.regular_code
