WITH shown AS (
    SELECT checkout_month, material_group, sum(n)::BIGINT AS total_checkouts
    FROM counted
    WHERE checkout_year BETWEEN 2005 AND 2025 AND checkout_month BETWEEN 1 AND 12
    GROUP BY checkout_month, material_group
    QUALIFY sum(sum(n)) OVER (PARTITION BY checkout_month) BETWEEN 1 AND 1000 * sum(n)
)
SELECT checkout_month, material_group, total_checkouts, display_label,
       ((2000 * total_checkouts + whole) // (2 * whole)) / 10 AS share_pct,
       printf('%.1f%%', share_pct) AS share_label,
       monthname(make_date(2000, checkout_month, 1))
           || if(checkout_month <= 10, ' (2005-2025)', ' (2005-2024)') AS month_caption
FROM (SELECT *, sum(total_checkouts) OVER (PARTITION BY checkout_month) AS whole FROM shown)
JOIN group_labels USING (material_group)
