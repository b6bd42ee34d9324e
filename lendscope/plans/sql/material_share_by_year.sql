WITH shown AS (
    SELECT checkout_year, material_group, sum(n)::BIGINT AS total_checkouts
    FROM counted
    WHERE checkout_year BETWEEN 2005 AND 2025
    GROUP BY checkout_year, material_group
    QUALIFY sum(sum(n)) OVER (PARTITION BY checkout_year) BETWEEN 1 AND 1000 * sum(n)
)
SELECT checkout_year, material_group, total_checkouts, display_label,
       ((2000 * total_checkouts + whole) // (2 * whole)) / 10 AS share_pct,
       printf('%.1f%%', share_pct) AS share_label
FROM (SELECT *, sum(total_checkouts) OVER (PARTITION BY checkout_year) AS whole FROM shown)
JOIN group_labels USING (material_group)
