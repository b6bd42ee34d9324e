WITH totals AS (
    SELECT grain, if(grain = 'year', checkout_year, checkout_month) AS period, material_group, sum(n)::BIGINT AS total
    FROM (SELECT *, unnest(['year', 'month']) AS grain FROM export_records WHERE checkout_year BETWEEN 2005 AND 2025)
    GROUP BY ALL
), slices AS (
    SELECT *, CASE WHEN sum(total) OVER (PARTITION BY grain, period) BETWEEN 1 AND 1000 * total
                    AND (grain = 'year' OR period BETWEEN 1 AND 12) THEN total END AS shown
    FROM totals
)
SELECT grain, period, material_group, display_label, total AS total_checkouts,
       ((2000 * shown + whole) // (2 * whole)) / 10 AS share_pct
FROM (SELECT *, sum(shown) OVER (PARTITION BY grain, period) AS whole FROM slices)
JOIN group_labels USING (material_group)
