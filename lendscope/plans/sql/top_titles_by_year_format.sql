SELECT checkout_year, material_group, row_number() OVER (cell ORDER BY sum(n) DESC, title)::INTEGER AS position,
       title, sum(n)::BIGINT AS total_checkouts, sum(n) / sum(sum(n)) OVER cell AS share
FROM titled_loans
WHERE title <> '<Unknown Title>' AND NOT starts_with(title, 'Uncataloged')
GROUP BY checkout_year, material_group, title
WINDOW cell AS (PARTITION BY checkout_year, material_group)
QUALIFY position <= 5
