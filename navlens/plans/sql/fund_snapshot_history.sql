-- fund_snapshot_history: reference statement in DuckDB SQL over the input tables as views.
WITH cohort AS (
    SELECT DISTINCT scheme_code, category_group_clean FROM scheme_master
    WHERE scheme_plan = 'Direct' AND scheme_option = 'Growth'),
typed AS (
    SELECT scheme_code, date AS nav_date, published_at,
           CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav
    FROM nav_history WHERE scheme_code IN (SELECT scheme_code FROM cohort)),
prices AS (SELECT DISTINCT scheme_code, nav_date, published_at, nav FROM typed WHERE nav > 0),
snapshots AS (
    SELECT (month + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS snapshot_date
    FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(date)) FROM nav_history),
                                        (SELECT date_trunc('month', max(published_at)) FROM nav_history),
                                        INTERVAL 1 MONTH)) AS month)
    WHERE snapshot_date < (SELECT max(published_at)::DATE FROM nav_history)),
known AS (
    SELECT snapshot_date, scheme_code, nav_date, arg_max(nav, (published_at, nav)) AS nav
    FROM snapshots JOIN prices ON nav_date <= snapshot_date AND published_at::DATE <= snapshot_date
    GROUP BY ALL),
moves AS (
    SELECT *, nav::DOUBLE / (lag(nav) OVER (PARTITION BY snapshot_date, scheme_code ORDER BY nav_date))::DOUBLE AS ratio
    FROM known),
latest AS (
    SELECT snapshot_date, scheme_code, max(nav_date) AS latest_nav_date, arg_max(nav, nav_date) AS latest_nav
    FROM moves GROUP BY ALL
    HAVING date_diff('day', max(nav_date), snapshot_date) <= 45
       AND NOT coalesce(bool_or(ratio BETWEEN 8 AND 12 OR ratio BETWEEN 80 AND 120 OR ratio BETWEEN 0.08 AND 0.125
                                OR ratio BETWEEN 0.008 AND 0.0125), false)),
past AS (
    SELECT l.snapshot_date, l.scheme_code,
           arg_max(k.nav, k.nav_date) FILTER (k.nav_date <= l.latest_nav_date - INTERVAL 1 YEAR)::DOUBLE AS nav_1,
           arg_max(k.nav, k.nav_date) FILTER (k.nav_date <= l.latest_nav_date - INTERVAL 3 YEAR)::DOUBLE AS nav_3,
           arg_max(k.nav, k.nav_date) FILTER (k.nav_date <= l.latest_nav_date - INTERVAL 5 YEAR)::DOUBLE AS nav_5
    FROM latest l JOIN known k ON k.snapshot_date = l.snapshot_date AND k.scheme_code = l.scheme_code
    GROUP BY ALL),
returns AS (
    SELECT snapshot_date, scheme_code, category_group_clean, latest_nav_date, latest_nav,
           latest_nav::DOUBLE / nav_1 - 1 AS return_1y, pow(latest_nav::DOUBLE / nav_3, 1.0::DOUBLE / 3) - 1 AS cagr_3y,
           pow(latest_nav::DOUBLE / nav_5, 1.0::DOUBLE / 5) - 1 AS cagr_5y
    FROM latest JOIN past USING (snapshot_date, scheme_code) JOIN cohort USING (scheme_code))
SELECT *, CASE WHEN cagr_3y IS NOT NULL THEN
    rank() OVER (PARTITION BY snapshot_date, category_group_clean ORDER BY cagr_3y DESC NULLS LAST) END AS rank_3y
FROM returns
