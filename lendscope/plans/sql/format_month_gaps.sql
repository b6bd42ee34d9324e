WITH months AS (
    SELECT DISTINCT material_type, make_date(checkout_year, checkout_month, 1) AS month_start
    FROM title_checkouts
    WHERE material_type IS NOT NULL AND checkout_year BETWEEN 2005 AND 2025 AND checkout_month BETWEEN 1 AND 12
)
SELECT material_type,
       (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_start - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month_start, next_start) - 1)::INTEGER AS missing_months
FROM (SELECT *, lead(month_start) OVER (PARTITION BY material_type ORDER BY month_start) AS next_start FROM months)
WHERE missing_months > 0
