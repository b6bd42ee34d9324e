WITH shared AS (
    SELECT *, count(*) OVER (PARTITION BY checkout_year)::INTEGER AS shared_months
    FROM (
        SELECT checkout_year, checkout_month FROM dated_loans
        INTERSECT
        SELECT checkout_year + 1, checkout_month FROM dated_loans
    )
)
SELECT *, (total_checkouts - previous_checkouts) / nullif(previous_checkouts, 0) AS growth
FROM (
    SELECT s.checkout_year, material_group, shared_months,
           sum(if(l.checkout_year = s.checkout_year, n, 0))::BIGINT AS total_checkouts,
           sum(if(l.checkout_year < s.checkout_year, n, 0))::BIGINT AS previous_checkouts
    FROM shared s
    JOIN dated_loans l ON l.checkout_month = s.checkout_month AND s.checkout_year - l.checkout_year IN (0, 1)
    GROUP BY ALL
)
