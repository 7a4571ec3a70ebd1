SELECT ip, site,
    'https://geo.example/' || ip || '/geo/lookup' AS path_url,
    'https://geo.example/lookup?ip=' || replace(url_encode(ip) || '&site=' || url_encode(site), '%20', '+')
        AS params_url,
    count(*) AS input_rows
FROM (SELECT ip, coalesce(site, '') AS site FROM lookup_inputs WHERE ip IS NOT NULL)
GROUP BY ip, site
