-- input_validation_report: reference statement in DuckDB SQL over the input tables as views.
SELECT 'repeated_catalogue_keys' AS "check",
       (SELECT count(DISTINCT scheme_code) FROM scheme_master) AS checked,
       (SELECT count(*) FROM (SELECT scheme_code FROM scheme_master GROUP BY scheme_code HAVING count(*) > 1)) AS failing
UNION ALL SELECT 'repeated_catalogue_rows', (SELECT count(*) FROM scheme_master),
       (SELECT count(*) FROM scheme_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_master))
UNION ALL SELECT 'repeated_price_rows', (SELECT count(*) FROM nav_history),
       (SELECT count(*) FROM nav_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history))
UNION ALL SELECT 'repeated_price_keys', (SELECT count(*) FROM (SELECT DISTINCT scheme_code, date FROM nav_history)),
       (SELECT count(*) FROM (SELECT scheme_code, date FROM nav_history GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'unmatched_price_rows', (SELECT count(*) FROM nav_history),
       (SELECT count(*) FROM nav_history WHERE scheme_code NOT IN (SELECT scheme_code FROM scheme_master))
UNION ALL SELECT 'invalid_nav_rows', (SELECT count(*) FROM nav_history),
       (SELECT count(*) FROM nav_history WHERE coalesce(CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END > 0, false) = false)
UNION ALL SELECT 'schemes_without_prices', (SELECT count(DISTINCT scheme_code) FROM scheme_master),
       (SELECT count(DISTINCT scheme_code) FROM scheme_master WHERE scheme_code NOT IN (SELECT scheme_code FROM nav_history))
