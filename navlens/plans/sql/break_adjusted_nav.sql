-- break_adjusted_nav: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, nav_date, nav, break_type, unit_exponent, adjusted_nav,
       adjusted_nav / lag(adjusted_nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1 AS adjusted_return
FROM (SELECT r.scheme_code, r.nav_date, r.nav, b.break_type, e.unit_exponent, r.nav::DOUBLE * pow(10, e.unit_exponent) AS adjusted_nav
      FROM returns r LEFT JOIN breaks b ON b.scheme_code = r.scheme_code AND b.nav_date = r.nav_date,
      LATERAL (SELECT coalesce(sum(CASE l.break_type WHEN 'x10' THEN 1 WHEN 'x100' THEN 2 WHEN '/10' THEN -1 ELSE -2 END), 0)::BIGINT AS unit_exponent
               FROM breaks l WHERE l.scheme_code = r.scheme_code AND l.nav_date > r.nav_date) e)
