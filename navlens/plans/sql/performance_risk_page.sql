-- performance_risk_page: reference statement in DuckDB SQL over the input tables as views.
, leaders AS (
    SELECT scheme_code, row_number() OVER (ORDER BY return_volatility_ratio DESC, scheme_code) AS leader_position
    FROM dashboard WHERE return_volatility_ratio IS NOT NULL QUALIFY leader_position <= 10)
SELECT scheme_code, scheme_name, amc, category_group_clean, return_1y, cagr_3y, cagr_5y, annualized_volatility,
       return_volatility_ratio, cagr_3y - cagr_5y AS cagr_difference,
       avg(return_1y) OVER (PARTITION BY category_group_clean) AS category_return_1y,
       avg(cagr_3y) OVER (PARTITION BY category_group_clean) AS category_cagr_3y,
       avg(cagr_5y) OVER (PARTITION BY category_group_clean) AS category_cagr_5y,
       avg(annualized_volatility) OVER (PARTITION BY category_group_clean) AS category_volatility, leader_position
FROM dashboard LEFT JOIN leaders USING (scheme_code)
