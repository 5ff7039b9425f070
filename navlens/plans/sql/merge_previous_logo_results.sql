-- merge_previous_logo_results: reference statement in DuckDB SQL over the input tables as views.
SELECT f.amc, f.domain,
       coalesce((SELECT h.logo_url FROM logo_history h
                 WHERE regexp_replace(h.amc, '^\s+|\s+$', '', 'g') = regexp_replace(f.amc, '^\s+|\s+$', '', 'g') AND h.logo_url IS NOT NULL AND regexp_replace(h.logo_url, '^\s+|\s+$', '', 'g') <> ''
                 ORDER BY h.seq DESC LIMIT 1), f.logo_url) AS logo_url,
       coalesce((SELECT h.status FROM logo_history h
                 WHERE regexp_replace(h.amc, '^\s+|\s+$', '', 'g') = regexp_replace(f.amc, '^\s+|\s+$', '', 'g') AND h.status IS NOT NULL AND regexp_replace(h.status, '^\s+|\s+$', '', 'g') <> ''
                 ORDER BY h.seq DESC LIMIT 1), f.status) AS status
FROM fund_houses f
