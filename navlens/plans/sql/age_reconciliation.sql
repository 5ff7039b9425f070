-- age_reconciliation: reference statement in DuckDB SQL over the input tables as views.
SELECT count(*) FILTER (WHERE fund_age_tier = '<1Y') AS under_1y,
       count(*) FILTER (WHERE return_1y IS NULL) AS missing_1y,
       count(*) FILTER (WHERE fund_age_tier = '<1Y' AND return_1y IS NULL) AS both,
       count(*) FILTER (WHERE fund_age_tier = '<1Y' AND return_1y IS NOT NULL) AS under_1y_with_return,
       count(*) FILTER (WHERE fund_age_tier <> '<1Y' AND return_1y IS NULL) AS older_missing_return
FROM enriched
