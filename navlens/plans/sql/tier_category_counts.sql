-- tier_category_counts: reference statement in DuckDB SQL over the input tables as views.
SELECT fund_age_tier, category_group_clean, count(*) AS schemes FROM dashboard GROUP BY ALL
