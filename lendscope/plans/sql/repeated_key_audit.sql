SELECT title, material_type, checkout_year, checkout_month,
       sum(copies)::BIGINT AS num_rows,
       count(*) AS distinct_rows,
       coalesce(sum(n * copies), 0)::BIGINT AS total_checkouts,
       coalesce(sum(n * copies) - sum(n), 0)::BIGINT AS copied_checkouts
FROM (SELECT *, count(*) AS copies FROM counted GROUP BY ALL)
GROUP BY ALL
HAVING sum(copies) > 1
