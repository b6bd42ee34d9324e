WITH months AS (
    SELECT title, month_start, sum(n)::BIGINT AS total, min(month_start) OVER (PARTITION BY title) AS first_month
    FROM titled_loans
    GROUP BY title, month_start
)
SELECT a.title, a.month_start, a.total AS total_checkouts, coalesce(sum(b.total), 0)::BIGINT AS prior_checkouts,
       2 * sum(if(date_diff('month', b.month_start, a.month_start) = 12, b.total, 0)) >= a.total AS is_recurring
FROM months a
LEFT JOIN months b ON a.title = b.title AND date_diff('month', b.month_start, a.month_start) BETWEEN 1 AND 12
WHERE a.total >= 20 AND date_diff('month', a.first_month, a.month_start) >= 12
GROUP BY a.title, a.month_start, a.total
HAVING 12 * a.total >= 5 * prior_checkouts
