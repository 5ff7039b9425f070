-- return_volatility_leaders: reference statement in DuckDB SQL over the input tables as views.
SELECT row_number() OVER (ORDER BY return_volatility_ratio DESC, scheme_code) AS position, scheme_code,
       scheme_name, category_group_clean, cagr_3y, cagr_5y, annualized_volatility, return_volatility_ratio
FROM dashboard WHERE return_volatility_ratio IS NOT NULL
ORDER BY return_volatility_ratio DESC, scheme_code LIMIT 10
