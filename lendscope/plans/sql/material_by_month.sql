SELECT checkout_month, material_group, sum(n)::BIGINT AS total_checkouts
FROM counted
WHERE checkout_year BETWEEN 2005 AND 2025
GROUP BY ALL
