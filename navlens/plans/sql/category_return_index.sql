-- category_return_index: reference statement in DuckDB SQL over the input tables as views.
SELECT category_group_clean, nav_date, members, index_return,
       100 * product(1 + index_return) OVER (PARTITION BY category_group_clean ORDER BY nav_date) AS index_level
FROM (SELECT d.category_group_clean, d.nav_date, m.members, CASE WHEN m.members > 0 THEN d.total / m.members ELSE 0 END AS index_return
      FROM (SELECT u.category_group_clean, c.nav_date, coalesce(sum(c.daily_return), 0) AS total
            FROM clean c JOIN universe u ON u.scheme_code = c.scheme_code GROUP BY ALL) d,
      LATERAL (SELECT count(*) AS members
               FROM (SELECT u.category_group_clean AS g, min(c.nav_date) AS a, max(c.nav_date) AS b
                     FROM clean c JOIN universe u ON u.scheme_code = c.scheme_code GROUP BY c.scheme_code, u.category_group_clean) s
               WHERE s.g IS NOT DISTINCT FROM d.category_group_clean AND s.a < d.nav_date AND s.b >= d.nav_date) m)
