-- missing_price_days: reference statement in DuckDB SQL over the input tables as views.
WITH priced AS (SELECT DISTINCT scheme_code, date AS nav_date FROM nav_history WHERE regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) > 0),
spans AS (SELECT scheme_code, min(nav_date) AS a, max(nav_date) AS b FROM priced GROUP BY scheme_code),
dates AS (SELECT nav_date, count(*) AS n FROM priced GROUP BY nav_date),
business AS (SELECT nav_date, row_number() OVER (ORDER BY nav_date) AS day
             FROM dates d WHERE 2 * n >= (SELECT count(*) FROM spans s WHERE d.nav_date BETWEEN s.a AND s.b)),
missing AS (SELECT s.scheme_code, b.nav_date, b.day - row_number() OVER (PARTITION BY s.scheme_code ORDER BY b.day) AS run
            FROM spans s JOIN business b ON b.nav_date BETWEEN s.a AND s.b
            ANTI JOIN priced p ON p.scheme_code = s.scheme_code AND p.nav_date = b.nav_date)
SELECT scheme_code, min(nav_date) AS gap_start, max(nav_date) AS gap_end, count(*) AS missing_days FROM missing GROUP BY scheme_code, run
