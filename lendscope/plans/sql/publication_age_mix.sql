WITH aged AS (
    SELECT *, checkout_year - TRY_CAST(regexp_extract(publication_year, '[0-9]{4}') AS INTEGER) AS difference,
           if(difference < 0, 0, difference) AS age, if(difference IS NULL, 0, n) AS dated
    FROM dated_loans
)
SELECT checkout_year, material_group, sum(n)::BIGINT AS total_checkouts, sum(n - dated)::BIGINT AS undated_checkouts,
       sum(if(age <= 1, n, 0))::BIGINT AS new_checkouts, min(age) FILTER (2 * so_far >= all_dated) AS median_age
FROM (
    SELECT *, sum(dated) OVER (PARTITION BY checkout_year, material_group ORDER BY age) AS so_far,
           sum(dated) OVER (PARTITION BY checkout_year, material_group) AS all_dated
    FROM aged
)
GROUP BY ALL
