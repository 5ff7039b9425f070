-- clean_top_funds: reference statement in DuckDB SQL over the input tables as views.
SELECT row_number() OVER (ORDER BY cagr_3y DESC, scheme_code) AS position, scheme_code, scheme_name, amc,
       category_group_clean, latest_nav_date, return_1y, cagr_3y, cagr_5y
FROM clean_analytics WHERE cagr_3y IS NOT NULL
ORDER BY cagr_3y DESC, scheme_code LIMIT 20
