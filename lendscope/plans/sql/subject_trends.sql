WITH listed AS (
    SELECT *, unnest(list_distinct([lower(trim(entry, ' ')) FOR entry IN string_split(subjects, ',')])) AS subject
    FROM (SELECT *, sum(n) OVER (PARTITION BY checkout_year) AS year_total FROM dated_loans)
)
SELECT subject, checkout_year, sum(n)::BIGINT AS total_checkouts, count(DISTINCT title) AS distinct_titles,
       sum(n) / year_total AS year_share, first(checkout_month ORDER BY month_total DESC, checkout_month) AS peak_month
FROM (SELECT *, sum(n) OVER (PARTITION BY subject, checkout_year, checkout_month) AS month_total FROM listed)
WHERE subject <> ''
GROUP BY subject, checkout_year, year_total
