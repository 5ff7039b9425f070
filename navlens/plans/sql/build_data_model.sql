-- build_data_model: reference statement in DuckDB SQL over the input tables as views.
SELECT scheme_code, date AS nav_date, CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS nav, scheme_name, isin, published_at
FROM nav_history
