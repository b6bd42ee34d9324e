WITH shares AS (
    SELECT *, total_checkouts / nullif(sum(total_checkouts) OVER (PARTITION BY month_start), 0) AS share
    FROM monthly_series
    QUALIFY share IS NOT NULL
), runs AS (
    SELECT material_group, cut.month_start AS break_month, s.month_start >= cut.month_start AS is_later,
           avg(s.share) AS level, var_pop(s.share) * count(*) AS squared_error
    FROM shares cut JOIN shares s USING (material_group)
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT material_group, break_month, a.level AS share_before, b.level AS share_after
FROM runs a JOIN runs b USING (material_group, break_month)
WHERE NOT a.is_later AND b.is_later
QUALIFY row_number() OVER (
    PARTITION BY material_group ORDER BY round(a.squared_error + b.squared_error, 14), break_month
) = 1
