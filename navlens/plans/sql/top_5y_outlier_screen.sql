-- top_5y_outlier_screen: reference statement in DuckDB SQL over the input tables as views.
SELECT row_number() OVER (ORDER BY cagr_5y DESC, scheme_code) AS position, scheme_code, scheme_name, amc,
       category, nav_5y_ago, latest_nav, cagr_5y
FROM investor WHERE cagr_5y IS NOT NULL ORDER BY cagr_5y DESC, scheme_code LIMIT 15
