SELECT material_type, coalesce(display_label, material_type) AS display_label, format_family, total_checkouts,
       total_checkouts / nullif(sum(total_checkouts) OVER (PARTITION BY format_family), 0) AS family_share
FROM (SELECT material_type, sum(n)::BIGINT AS total_checkouts FROM counted GROUP BY ALL)
LEFT JOIN material_types USING (material_type)
