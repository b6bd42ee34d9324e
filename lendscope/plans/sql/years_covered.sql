SELECT checkout_year, count(*) OVER () AS num_years,
       count(DISTINCT checkout_month) FILTER (checkout_month BETWEEN 1 AND 12) AS months_present
FROM title_checkouts
WHERE checkout_year BETWEEN 2005 AND 2025
GROUP BY checkout_year
