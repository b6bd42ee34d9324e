SELECT series_name, checkout_year, material_group, sum(n)::BIGINT AS total_checkouts,
       sum(n) / sum(sum(n)) OVER (PARTITION BY series_name, checkout_year) AS share
FROM dated_loans JOIN watched ON title = watched_title AND material_type IS NOT DISTINCT FROM watched_format
GROUP BY series_name, checkout_year, material_group
