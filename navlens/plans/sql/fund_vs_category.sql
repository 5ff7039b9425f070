-- fund_vs_category: reference statement in DuckDB SQL over the input tables as views.
SELECT b.scheme_code, b.horizon, d.scheme_name, d.amc, d.category_group_clean, d.fund_age_tier,
       b.fund_return,
       avg(b.fund_return) OVER (PARTITION BY d.category_group_clean, b.horizon) AS category_return,
       b.fund_return - avg(b.fund_return) OVER (PARTITION BY d.category_group_clean, b.horizon) AS difference,
       rank() OVER (PARTITION BY d.category_group_clean, b.horizon ORDER BY b.fund_return DESC NULLS LAST) AS category_rank
FROM by_horizon b JOIN dashboard d ON d.scheme_code = b.scheme_code
