SELECT material_group, title, sum(n)::BIGINT AS estimated_checkouts,
       sum(sum(n)) OVER (PARTITION BY material_group)::BIGINT AS group_checkouts
FROM counted
WHERE title IS NOT NULL AND n > 0
GROUP BY material_group, title
QUALIFY 200 * estimated_checkouts >= group_checkouts
