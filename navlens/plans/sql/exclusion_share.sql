-- exclusion_share: reference statement in DuckDB SQL over the input tables as views.
SELECT count(DISTINCT r.scheme_code) FILTER (WHERE e.scheme_code IS NOT NULL) AS affected_schemes,
       count(DISTINCT r.scheme_code) AS total_schemes,
       CASE WHEN count(DISTINCT r.scheme_code) > 0
            THEN (count(DISTINCT r.scheme_code) FILTER (WHERE e.scheme_code IS NOT NULL))::DOUBLE
                 / count(DISTINCT r.scheme_code) END AS affected_share
FROM returns r LEFT JOIN excluded e ON e.scheme_code = r.scheme_code
