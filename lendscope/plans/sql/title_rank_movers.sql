WITH ranked AS (
    SELECT checkout_year, title, sum(n)::BIGINT AS total_checkouts,
           rank() OVER (PARTITION BY checkout_year ORDER BY sum(n) DESC) AS year_rank
    FROM titled_loans
    GROUP BY checkout_year, title
)
SELECT a.*, b.year_rank AS previous_rank, b.year_rank - a.year_rank AS places_gained
FROM ranked a LEFT JOIN ranked b ON a.title = b.title AND b.checkout_year = a.checkout_year - 1
WHERE a.year_rank <= 100
