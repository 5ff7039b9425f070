-- normalize_domains: reference statement in DuckDB SQL over the input tables as views.
SELECT amc, domain AS raw_domain,
       CASE WHEN domain IS NULL OR regexp_replace(domain, '^\s+|\s+$', '', 'g') = '' THEN NULL
            WHEN starts_with(regexp_replace(domain, '^\s+|\s+$', '', 'g'), 'http://') OR starts_with(regexp_replace(domain, '^\s+|\s+$', '', 'g'), 'https://')
                 THEN regexp_replace(regexp_replace(domain, '^\s+|\s+$', '', 'g'), '/+$', '')
            ELSE regexp_replace('https://' || regexp_replace(domain, '^\s+|\s+$', '', 'g'), '/+$', '') END AS domain
FROM fund_houses
