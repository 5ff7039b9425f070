-- rolling_volatility: reference statement in DuckDB SQL over the input tables as views.
SELECT c.scheme_code, c.nav_date, count(p.daily_return) AS return_observations,
       CASE WHEN (SELECT min(f.nav_date) FROM clean f WHERE f.scheme_code = c.scheme_code) <= c.nav_date - INTERVAL 1 YEAR
            THEN stddev_samp(p.daily_return) * sqrt(252) END AS annualized_volatility
FROM clean c JOIN clean p ON p.scheme_code = c.scheme_code AND p.nav_date <= c.nav_date AND p.nav_date > c.nav_date - INTERVAL 1 YEAR
GROUP BY c.scheme_code, c.nav_date
