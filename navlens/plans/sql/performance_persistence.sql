-- performance_persistence: reference statement in DuckDB SQL over the input tables as views.
SELECT category_group_clean, quarter, next_quarter, count(*) AS scheme_years,
       count(*) / sum(count(*)) OVER (PARTITION BY category_group_clean, quarter) AS share
FROM (WITH yearly AS (SELECT scheme_code, year(nav_date)::BIGINT AS year, arg_max(nav, nav_date)::DOUBLE / arg_min(nav, nav_date)::DOUBLE - 1 AS r
                      FROM clean GROUP BY scheme_code, year(nav_date)),
      placed AS (SELECT y.scheme_code, y.year, u.category_group_clean,
                        1 + (4 * (rank() OVER (PARTITION BY y.year, u.category_group_clean ORDER BY y.r DESC) - 1))
                            // count(*) OVER (PARTITION BY y.year, u.category_group_clean) AS quarter
                 FROM yearly y JOIN universe u ON u.scheme_code = y.scheme_code)
      SELECT a.category_group_clean, a.quarter, b.quarter AS next_quarter, a.year, max(a.year) OVER () AS latest
      FROM placed a LEFT JOIN placed b ON b.scheme_code = a.scheme_code AND b.year = a.year + 1)
WHERE year < latest
GROUP BY category_group_clean, quarter, next_quarter
