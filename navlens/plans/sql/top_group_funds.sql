-- top_group_funds: reference statement in DuckDB SQL over the input tables as views.
SELECT row_number() OVER (ORDER BY cagr_3y DESC, scheme_code) AS position, scheme_code, scheme_name, amc,
       category, round(cagr_3y * 100, 2) AS cagr_3y_pct, round(cagr_5y * 100, 2) AS cagr_5y_pct,
       round(annualized_volatility * 100, 2) AS volatility_pct, round(maximum_drawdown * 100, 2) AS drawdown_pct,
       return_rank_3y, composite_score, overall_category_rank
FROM investor WHERE category_group_clean = 'Equity Scheme' AND cagr_3y IS NOT NULL
ORDER BY cagr_3y DESC, scheme_code LIMIT 20
