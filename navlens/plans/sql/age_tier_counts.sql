-- age_tier_counts: reference statement in DuckDB SQL over the input tables as views.
SELECT fund_age_tier,
       CASE fund_age_tier WHEN '<1Y' THEN 1 WHEN '1-3Y' THEN 2 WHEN '3-5Y' THEN 3 WHEN '5Y+' THEN 4 END::BIGINT AS tier_order,
       count(*) AS schemes
FROM enriched GROUP BY fund_age_tier
