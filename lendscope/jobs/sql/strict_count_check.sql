SELECT checkouts,
       CASE WHEN regexp_full_match(checkouts, '[[:space:],]*') THEN 'empty'
            WHEN regexp_full_match(replace(checkouts, ',', ''), '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN 'out_of_range'
            ELSE 'not_integer' END AS reason,
       count(*) AS num_rows, min(checkout_year) AS min_year, max(checkout_year) AS max_year
FROM counted
WHERE checkouts IS NOT NULL AND n IS NULL
GROUP BY checkouts
