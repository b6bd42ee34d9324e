WITH cohorts AS (
    SELECT material_group, title, min(checkout_year) AS cohort_year,
           count(*) OVER (PARTITION BY material_group, min(checkout_year)) AS cohort_titles
    FROM titled_loans
    GROUP BY material_group, title
)
SELECT material_group, cohort_year, checkout_year - cohort_year AS age, cohort_titles,
       count(DISTINCT title) AS active_titles, sum(n)::BIGINT AS total_checkouts,
       count(DISTINCT title) / cohort_titles AS retention
FROM titled_loans JOIN cohorts USING (material_group, title)
GROUP BY material_group, cohort_year, checkout_year, cohort_titles
