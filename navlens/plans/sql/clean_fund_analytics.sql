-- clean_fund_analytics: reference statement in DuckDB SQL over the input tables as views.
SELECT * FROM clean_analytics
