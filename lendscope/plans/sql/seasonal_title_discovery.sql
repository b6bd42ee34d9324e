WITH cells AS (
    SELECT title, checkout_year, checkout_month, sum(n) AS total,
           sum(n) = max(sum(n)) OVER (PARTITION BY title, checkout_year) AS is_best
    FROM titled_loans
    GROUP BY title, checkout_year, checkout_month
), peaks AS (
    SELECT title, checkout_month AS peak_month, sum(total) AS peak_total, count_if(is_best)::INTEGER AS peak_years
    FROM cells
    GROUP BY title, checkout_month
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY sum(total) DESC, checkout_month) = 1
), titles AS (
    SELECT title, sum(total)::BIGINT AS total_checkouts, count(DISTINCT checkout_year)::INTEGER AS active_years
    FROM cells
    GROUP BY title
)
SELECT title, peak_month, peak_total / total_checkouts AS peak_share, total_checkouts, active_years, peak_years
FROM peaks JOIN titles USING (title)
WHERE active_years >= 3 AND 3 * peak_total >= total_checkouts
