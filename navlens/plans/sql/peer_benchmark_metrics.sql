-- peer_benchmark_metrics: reference statement in DuckDB SQL over the input tables as views.
, moves AS (
    SELECT scheme_code, category_group_clean, nav_date, daily_return AS r FROM clean JOIN universe USING (scheme_code)
    WHERE daily_return IS NOT NULL),
paired AS (
    SELECT a.scheme_code, a.category_group_clean, a.r, avg(b.r) AS p
    FROM moves a JOIN moves b ON a.nav_date = b.nav_date AND a.category_group_clean IS NOT DISTINCT FROM b.category_group_clean
         AND a.scheme_code <> b.scheme_code
    GROUP BY a.scheme_code, a.category_group_clean, a.nav_date, a.r)
SELECT scheme_code, category_group_clean, count(*) AS observations,
       CASE WHEN min(p) < max(p) THEN covar_samp(r, p) / var_samp(p) END AS beta,
       CASE WHEN min(p) < max(p) AND min(r) < max(r) THEN corr(r, p) END AS correlation,
       stddev_samp(r - p) * sqrt(252) AS tracking_error
FROM paired GROUP BY scheme_code, category_group_clean
