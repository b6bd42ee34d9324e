WITH shares AS (
    SELECT material_type, checkout_year, coalesce(sum(n), 0) / year_total AS share
    FROM (SELECT DISTINCT material_type FROM dated_loans WHERE material_type IS NOT NULL)
    CROSS JOIN (SELECT checkout_year, sum(n) AS year_total FROM dated_loans GROUP BY ALL)
    LEFT JOIN dated_loans USING (material_type, checkout_year)
    GROUP BY material_type, checkout_year, year_total
), peaks AS (
    SELECT material_type, first(checkout_year ORDER BY share DESC, checkout_year) AS peak_year, max(share) AS peak_share
    FROM shares
    GROUP BY ALL
)
SELECT material_type, min(checkout_year) FILTER (share > 0) AS first_year,
       max(checkout_year) FILTER (share > 0) AS last_year, peak_year, peak_share,
       min(checkout_year) FILTER (checkout_year > peak_year AND 2 * share < peak_share) AS halved_year,
       if(count(*) > 1, regr_slope(share, checkout_year), NULL) AS share_slope
FROM shares JOIN peaks USING (material_type)
GROUP BY material_type, peak_year, peak_share
