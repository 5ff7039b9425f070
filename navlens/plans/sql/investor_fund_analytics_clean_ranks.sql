-- investor_fund_analytics_clean_ranks: reference statement in DuckDB SQL over the input tables as views.
, kept AS (SELECT * FROM inv_metrics WHERE scheme_code NOT IN (SELECT scheme_code FROM excluded)),
kept_ranks AS (
    SELECT *, rank() OVER (peers ORDER BY cagr_3y DESC NULLS LAST) AS return_rank_3y,
           rank() OVER (peers ORDER BY cagr_5y DESC NULLS LAST) AS return_rank_5y,
           rank() OVER (peers ORDER BY annualized_volatility NULLS LAST) AS volatility_rank,
           rank() OVER (peers ORDER BY maximum_drawdown DESC NULLS LAST) AS drawdown_rank,
           rank() OVER (peers ORDER BY return_volatility_ratio DESC NULLS LAST) AS risk_adjusted_rank
    FROM kept WINDOW peers AS (PARTITION BY category_group_clean, category)),
scored AS (SELECT *, return_rank_3y + return_rank_5y + volatility_rank + drawdown_rank AS composite_score FROM kept_ranks)
SELECT *, rank() OVER (PARTITION BY category_group_clean, category ORDER BY composite_score) AS overall_category_rank
FROM scored
