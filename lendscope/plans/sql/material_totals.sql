SELECT material_type, sum(n)::BIGINT AS total_checkouts FROM counted GROUP BY ALL
