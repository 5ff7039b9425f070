-- null_rates: reference statement in DuckDB SQL over the input tables as views.
, m AS (
    SELECT 'return_1y' AS metric, count(*) AS total_rows, count(*) FILTER (WHERE return_1y IS NULL) AS null_rows FROM enriched
    UNION ALL SELECT 'cagr_3y', count(*), count(*) FILTER (WHERE cagr_3y IS NULL) FROM enriched
    UNION ALL SELECT 'cagr_5y', count(*), count(*) FILTER (WHERE cagr_5y IS NULL) FROM enriched
    UNION ALL SELECT 'annualized_volatility', count(*), count(*) FILTER (WHERE annualized_volatility IS NULL) FROM enriched
    UNION ALL SELECT 'nav_1y_ago', count(*), count(*) FILTER (WHERE nav_1y_ago IS NULL) FROM enriched
    UNION ALL SELECT 'nav_3y_ago', count(*), count(*) FILTER (WHERE nav_3y_ago IS NULL) FROM enriched
    UNION ALL SELECT 'nav_5y_ago', count(*), count(*) FILTER (WHERE nav_5y_ago IS NULL) FROM enriched)
SELECT metric, total_rows, null_rows,
       CASE WHEN total_rows > 0 THEN round(100.0 * null_rows / total_rows, 1) END AS null_pct
FROM m
