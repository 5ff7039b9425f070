-- Tables that the report statements build on; $cohort narrows the active schemes.
WITH
catalogue AS (
    SELECT scheme_code, isin, isin2, scheme_name, amc, scheme_type, category, category_sub,
           category_group_clean, category_group, scheme_plan, scheme_option, first_date, last_date,
           is_active, is_stale, txic_code,
           CASE WHEN regexp_full_match(regexp_replace(aaum_cr_quarterly_avg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(aaum_cr_quarterly_avg, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS aaum_cr_quarterly_avg,
           aaum_quarter, aaum_quarter_end, nav_date AS latest_nav_date,
           CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latest_nav
    FROM scheme_master),
universe AS (SELECT DISTINCT * FROM catalogue WHERE is_active$cohort),
typed AS (
    SELECT scheme_code, date AS nav_date, CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav, published_at
    FROM nav_history
    WHERE scheme_code IN (SELECT scheme_code FROM universe)),
valid AS (
    SELECT scheme_code, nav_date, nav FROM typed WHERE nav > 0
    QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY published_at DESC, nav DESC) = 1),
returns AS (
    SELECT scheme_code, nav_date, nav, lag(nav) OVER w AS previous_nav,
           nav::DOUBLE / (lag(nav) OVER w)::DOUBLE - 1 AS daily_return
    FROM valid WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date)),
with_ratio AS (
    SELECT scheme_code, nav_date, previous_nav, nav, nav::DOUBLE / previous_nav::DOUBLE AS ratio
    FROM returns WHERE previous_nav IS NOT NULL),
breaks AS (
    SELECT scheme_code, nav_date, previous_nav, nav, ratio,
           CASE WHEN ratio BETWEEN 8 AND 12 THEN 'x10'
                WHEN ratio BETWEEN 80 AND 120 THEN 'x100'
                WHEN ratio BETWEEN 0.08 AND 0.125 THEN '/10'
                WHEN ratio BETWEEN 0.008 AND 0.0125 THEN '/100' END AS break_type
    FROM with_ratio
    WHERE ratio BETWEEN 8 AND 12 OR ratio BETWEEN 80 AND 120
       OR ratio BETWEEN 0.08 AND 0.125 OR ratio BETWEEN 0.008 AND 0.0125),
excluded AS (SELECT DISTINCT scheme_code FROM breaks),
clean AS (SELECT * FROM returns WHERE scheme_code NOT IN (SELECT scheme_code FROM excluded)),
clean_last AS (
    SELECT scheme_code, max(nav_date) AS latest_nav_date, arg_max(nav, nav_date) AS latest_nav
    FROM clean GROUP BY scheme_code),
lookback_targets AS (
    SELECT l.scheme_code, h.n AS horizon_years, l.latest_nav_date,
           (l.latest_nav_date - to_years(h.n))::DATE AS target_date
    FROM clean_last l CROSS JOIN (VALUES (1), (3), (5), (10)) h(n)),
lookback_hits AS (
    SELECT t.scheme_code, t.horizon_years, t.latest_nav_date, t.target_date,
           c.nav_date AS lookback_nav_date, c.nav AS lookback_nav
    FROM lookback_targets t ASOF JOIN clean c
      ON t.scheme_code = c.scheme_code AND t.target_date >= c.nav_date),
perf_a AS (
    SELECT u.scheme_code, u.scheme_name, u.amc, u.category, u.category_sub, u.category_group_clean,
           u.scheme_plan, u.scheme_option, u.first_date, l.latest_nav_date, l.latest_nav::DOUBLE AS latest_nav,
           l.latest_nav::DOUBLE / h1.lookback_nav::DOUBLE - 1 AS return_1y,
           pow(l.latest_nav::DOUBLE / h3.lookback_nav::DOUBLE, 1.0::DOUBLE / 3) - 1 AS cagr_3y,
           pow(l.latest_nav::DOUBLE / h5.lookback_nav::DOUBLE, 1.0::DOUBLE / 5) - 1 AS cagr_5y,
           pow(l.latest_nav::DOUBLE / h10.lookback_nav::DOUBLE, 1.0::DOUBLE / 10) - 1 AS cagr_10y,
           u.aaum_cr_quarterly_avg, u.aaum_quarter, u.is_active, u.is_stale
    FROM clean_last l JOIN universe u ON u.scheme_code = l.scheme_code
    LEFT JOIN lookback_hits h1 ON h1.scheme_code = l.scheme_code AND h1.horizon_years = 1
    LEFT JOIN lookback_hits h3 ON h3.scheme_code = l.scheme_code AND h3.horizon_years = 3
    LEFT JOIN lookback_hits h5 ON h5.scheme_code = l.scheme_code AND h5.horizon_years = 5
    LEFT JOIN lookback_hits h10 ON h10.scheme_code = l.scheme_code AND h10.horizon_years = 10),
risk_a AS (
    SELECT scheme_code,
           count(daily_return) AS trading_days,
           avg(daily_return) AS avg_daily_return,
           stddev_samp(daily_return) AS daily_volatility,
           stddev_samp(daily_return) * sqrt(252) AS annualized_volatility,
           min(daily_return) AS worst_daily_return,
           max(daily_return) AS best_daily_return,
           count(*) FILTER (WHERE daily_return > 0) AS positive_days,
           count(*) FILTER (WHERE daily_return < 0) AS negative_days,
           (count(*) FILTER (WHERE daily_return > 0))::DOUBLE / count(daily_return) AS positive_day_ratio,
           sqrt(avg(CASE WHEN daily_return < 0 THEN daily_return * daily_return
                         WHEN daily_return IS NOT NULL THEN 0.0 END)) AS downside_deviation,
           sqrt(avg(CASE WHEN daily_return < 0 THEN daily_return * daily_return
                         WHEN daily_return IS NOT NULL THEN 0.0 END)) * sqrt(252) AS annualized_downside_deviation
    FROM clean GROUP BY scheme_code HAVING count(daily_return) > 0),
drawdown_rows AS (
    SELECT scheme_code, nav_date, nav, running_peak, nav::DOUBLE / running_peak::DOUBLE - 1 AS drawdown
    FROM (SELECT scheme_code, nav_date, nav,
                 max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
          FROM clean)),
mdd_a AS (SELECT scheme_code, min(drawdown) AS maximum_drawdown FROM drawdown_rows GROUP BY scheme_code),
clean_analytics AS (
    SELECT p.*, r.trading_days, r.avg_daily_return, r.daily_volatility, r.annualized_volatility,
           r.worst_daily_return, r.best_daily_return, r.positive_days, r.negative_days,
           r.positive_day_ratio, r.downside_deviation, r.annualized_downside_deviation, m.maximum_drawdown
    FROM perf_a p LEFT JOIN risk_a r ON r.scheme_code = p.scheme_code
    LEFT JOIN mdd_a m ON m.scheme_code = p.scheme_code),
resolved AS (
    SELECT scheme_code, nav_date, nav FROM typed
    QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date
                               ORDER BY published_at DESC, nav DESC NULLS LAST) = 1),
endpoints AS (
    SELECT scheme_code, min(nav_date) AS first_nav_date, arg_min(nav, nav_date) AS first_nav,
           max(nav_date) AS latest_nav_date, arg_max(nav, nav_date) AS latest_nav
    FROM resolved WHERE nav IS NOT NULL GROUP BY scheme_code),
horizon_targets AS (
    SELECT e.scheme_code, e.latest_nav_date, h.horizon, (e.latest_nav_date - to_years(h.n))::DATE AS target_date
    FROM endpoints e CROSS JOIN (VALUES ('1Y', 1), ('3Y', 3), ('5Y', 5)) h(horizon, n)),
horizon_hits AS (
    SELECT t.scheme_code, t.latest_nav_date, t.horizon, t.target_date,
           r.nav AS historical_nav, r.nav_date AS historical_nav_date
    FROM horizon_targets t ASOF JOIN resolved r
      ON t.scheme_code = r.scheme_code AND t.target_date >= r.nav_date
    WHERE r.nav IS NOT NULL),
perf_b AS (
    SELECT u.scheme_code, u.scheme_name, u.amc, u.scheme_type, u.category, u.category_sub,
           u.category_group_clean, u.category_group, u.scheme_plan, u.scheme_option, u.first_date,
           u.last_date, u.is_active, u.is_stale, e.latest_nav_date, e.latest_nav::DOUBLE AS latest_nav,
           e.first_nav_date,
           h1.historical_nav::DOUBLE AS nav_1y_ago, h3.historical_nav::DOUBLE AS nav_3y_ago,
           h5.historical_nav::DOUBLE AS nav_5y_ago,
           CASE WHEN h1.historical_nav > 0 THEN e.latest_nav::DOUBLE / h1.historical_nav::DOUBLE - 1 END AS return_1y,
           CASE WHEN h3.historical_nav > 0 AND e.latest_nav >= 0
                THEN pow(e.latest_nav::DOUBLE / h3.historical_nav::DOUBLE, 1.0::DOUBLE / 3) - 1 END AS cagr_3y,
           CASE WHEN h5.historical_nav > 0 AND e.latest_nav >= 0
                THEN pow(e.latest_nav::DOUBLE / h5.historical_nav::DOUBLE, 1.0::DOUBLE / 5) - 1 END AS cagr_5y,
           CASE WHEN date_diff('day', e.first_nav_date, e.latest_nav_date) > 0 AND e.latest_nav > 0 AND e.first_nav > 0
                THEN pow(e.latest_nav::DOUBLE / e.first_nav::DOUBLE,
                         365.25 / date_diff('day', e.first_nav_date, e.latest_nav_date)) - 1 END AS cagr_since_inception
    FROM universe u LEFT JOIN endpoints e ON e.scheme_code = u.scheme_code
    LEFT JOIN horizon_hits h1 ON h1.scheme_code = u.scheme_code AND h1.horizon = '1Y'
    LEFT JOIN horizon_hits h3 ON h3.scheme_code = u.scheme_code AND h3.horizon = '3Y'
    LEFT JOIN horizon_hits h5 ON h5.scheme_code = u.scheme_code AND h5.horizon = '5Y'),
dd_b AS (
    SELECT scheme_code, min(CASE WHEN peak > 0 THEN nav::DOUBLE / peak::DOUBLE - 1 END) AS maximum_drawdown
    FROM (SELECT scheme_code, nav,
                 max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
          FROM resolved WHERE nav IS NOT NULL)
    GROUP BY scheme_code),
risk_b AS (
    SELECT s.scheme_code, s.return_observations, s.annualized_volatility, d.maximum_drawdown
    FROM (SELECT scheme_code, count(daily_return) AS return_observations,
                 stddev_samp(daily_return) * sqrt(252) AS annualized_volatility
          FROM returns GROUP BY scheme_code HAVING count(daily_return) > 0) s
    LEFT JOIN dd_b d ON d.scheme_code = s.scheme_code),
inv_metrics AS (
    SELECT p.*, k.return_observations, k.annualized_volatility, k.maximum_drawdown,
           CASE WHEN k.annualized_volatility > 0 THEN p.cagr_3y / k.annualized_volatility END AS return_volatility_ratio,
           CASE WHEN abs(k.maximum_drawdown) > 0 THEN p.cagr_3y / abs(k.maximum_drawdown) END AS return_drawdown_ratio
    FROM perf_b p LEFT JOIN risk_b k ON k.scheme_code = p.scheme_code),
rank_parts AS (
    SELECT *,
           rank() OVER (PARTITION BY category_group_clean, category ORDER BY cagr_3y DESC NULLS LAST) AS return_rank_3y,
           rank() OVER (PARTITION BY category_group_clean, category ORDER BY cagr_5y DESC NULLS LAST) AS return_rank_5y,
           rank() OVER (PARTITION BY category_group_clean, category ORDER BY annualized_volatility ASC NULLS LAST) AS volatility_rank,
           rank() OVER (PARTITION BY category_group_clean, category ORDER BY maximum_drawdown DESC NULLS LAST) AS drawdown_rank,
           rank() OVER (PARTITION BY category_group_clean, category ORDER BY return_volatility_ratio DESC NULLS LAST) AS risk_adjusted_rank
    FROM inv_metrics),
rankings AS (
    SELECT *, return_rank_3y + return_rank_5y + volatility_rank + drawdown_rank AS composite_score FROM rank_parts),
investor AS (
    SELECT *, rank() OVER (PARTITION BY category_group_clean, category ORDER BY composite_score ASC) AS overall_category_rank
    FROM rankings),
enriched AS (
    SELECT i.*,
           CASE WHEN f.first_date IS NULL THEN '5Y+'
                WHEN date_diff('day', f.first_date, DATE '2026-09-05') < 365 THEN '<1Y'
                WHEN date_diff('day', f.first_date, DATE '2026-09-05') < 1095 THEN '1-3Y'
                WHEN date_diff('day', f.first_date, DATE '2026-09-05') < 1825 THEN '3-5Y'
                ELSE '5Y+' END AS fund_age_tier
    FROM investor i JOIN (SELECT DISTINCT scheme_code, first_date FROM scheme_master) f
      ON f.scheme_code = i.scheme_code),
dashboard AS (SELECT * FROM enriched WHERE scheme_code NOT IN (SELECT scheme_code FROM excluded)),
by_horizon AS (
    SELECT d.scheme_code, h.horizon,
           CASE WHEN d.latest_nav IS NULL OR h.past IS NULL OR h.past = 0 THEN NULL
                WHEN h.n = 1 THEN d.latest_nav / h.past - 1
                WHEN d.latest_nav / h.past >= 0 THEN pow(d.latest_nav / h.past, 1.0::DOUBLE / h.n) - 1 END AS fund_return
    FROM dashboard d,
         LATERAL (VALUES ('1Y', d.nav_1y_ago, 1), ('3Y', d.nav_3y_ago, 3), ('5Y', d.nav_5y_ago, 5)) h(horizon, past, n))
