-- similar_return_series: reference statement in DuckDB SQL over the input tables as views.
SELECT * FROM (
    SELECT a.scheme_code, b.scheme_code AS partner_code,
           row_number() OVER (PARTITION BY a.scheme_code ORDER BY corr(a.daily_return, b.daily_return) DESC, b.scheme_code) AS position,
           count(*) AS common_dates, corr(a.daily_return, b.daily_return) AS correlation
    FROM clean a JOIN clean b ON b.nav_date = a.nav_date AND b.scheme_code <> a.scheme_code
    WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY a.scheme_code, b.scheme_code
    HAVING count(*) >= 252 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return))
WHERE position <= 10
