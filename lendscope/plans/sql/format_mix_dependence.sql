WITH cells AS (
    SELECT 'year' AS grain, checkout_year AS period, material_group, sum(n) AS observed FROM dated_loans GROUP BY ALL
    UNION ALL
    SELECT 'month', checkout_month, material_group, sum(n) FROM dated_loans GROUP BY ALL
), full_table AS (
    SELECT grain, period, material_group, whole, coalesce(observed, 0) AS seen, in_period * in_group / whole AS expected
    FROM (SELECT grain, sum(observed) AS whole FROM cells GROUP BY ALL)
    JOIN (SELECT grain, period, sum(observed) AS in_period FROM cells GROUP BY ALL) USING (grain)
    JOIN (SELECT grain, material_group, sum(observed) AS in_group FROM cells GROUP BY ALL) USING (grain)
    LEFT JOIN cells USING (grain, period, material_group)
)
SELECT grain, whole::BIGINT AS total_checkouts, chi_square, ((r - 1) * (c - 1))::INTEGER AS degrees_of_freedom,
       sqrt(chi_square / whole / nullif(least(r, c) - 1, 0)) AS cramers_v
FROM (
    SELECT grain, whole, sum(pow(seen - expected, 2) / expected) AS chi_square,
           count(DISTINCT period) AS r, count(DISTINCT material_group) AS c
    FROM full_table
    GROUP BY ALL
)
