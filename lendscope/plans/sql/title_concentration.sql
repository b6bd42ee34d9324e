WITH ranked AS (
    SELECT checkout_year, material_group, sum(n)::BIGINT AS total,
           row_number() OVER (cell ORDER BY sum(n) DESC) AS position, count(*) OVER cell AS num_titles
    FROM titled_loans
    GROUP BY checkout_year, material_group, title
    WINDOW cell AS (PARTITION BY checkout_year, material_group)
)
SELECT checkout_year, material_group, num_titles, sum(total)::BIGINT AS total_checkouts,
       median(total)::DOUBLE AS median_checkouts,
       sum(total) FILTER (position <= ceil(num_titles / 10)) / sum(total) AS top_tenth_share,
       sum(total * (num_titles + 1 - 2 * position)) / (num_titles * sum(total)) AS gini
FROM ranked
GROUP BY checkout_year, material_group, num_titles
