SELECT checkout_year, checkout_month, material_group, count(*) AS num_rows, sum(n)::BIGINT AS total_checkouts,
       count(DISTINCT title) AS distinct_titles
FROM dated_loans
GROUP BY CUBE (checkout_year, checkout_month, material_group)
HAVING count(*) > 0
