-- feed_lateness_windows: reference statement in DuckDB SQL over the input tables as views.
WITH arrivals AS (SELECT scheme_code, date, min(published_at) AS arrived FROM nav_history WHERE regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) > 0 GROUP BY scheme_code, date),
delays AS (SELECT date_trunc('week', date)::DATE AS week_start, greatest(0, date_diff('day', date, (arrived::TIMESTAMP)::DATE)) AS delay FROM arrivals)
SELECT week_start, count(*) AS prices, count(*) FILTER (WHERE delay = 0) AS same_day, count(*) FILTER (WHERE delay <= 3) AS within_3_days,
       count(*) FILTER (WHERE delay <= 7) AS within_7_days, max(delay) AS longest_delay
FROM delays GROUP BY week_start
