-- drawdown_recoveries: reference statement in DuckDB SQL over the input tables as views.
, peaks AS (
    SELECT scheme_code, nav_date AS peak_date, nav AS peak_nav,
           lead(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS recovery_date
    FROM drawdown_rows WHERE nav = running_peak)
SELECT p.scheme_code, peak_date, peak_nav, arg_min(d.nav_date, (d.nav, d.nav_date)) AS trough_date, min(d.nav) AS trough_nav,
       min(d.nav)::DOUBLE / peak_nav::DOUBLE - 1 AS depth, recovery_date,
       date_diff('day', peak_date, arg_min(d.nav_date, (d.nav, d.nav_date))) AS days_to_trough,
       date_diff('day', peak_date, recovery_date) AS days_to_recovery
FROM peaks p JOIN drawdown_rows d ON d.scheme_code = p.scheme_code AND d.nav_date > peak_date
     AND (recovery_date IS NULL OR d.nav_date < recovery_date)
GROUP BY p.scheme_code, peak_date, peak_nav, recovery_date
