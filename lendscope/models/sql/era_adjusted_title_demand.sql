WITH RECURSIVE cells AS (
    SELECT title, month_start, sum(sum(n)) OVER (PARTITION BY title) AS title_total,
           sum(sum(n)) OVER (PARTITION BY month_start) AS month_total
    FROM titled_loans
    GROUP BY title, month_start
), fitted AS (
    SELECT 1 AS iteration, *, 1::DOUBLE AS factor FROM cells
    UNION ALL
    SELECT iteration + 1, title, month_start, title_total, month_total,
           month_total / sum(demand) OVER (PARTITION BY month_start)
    FROM (SELECT *, title_total / sum(factor) OVER (PARTITION BY title) AS demand FROM fitted WHERE iteration < 10)
)
SELECT title, count(*)::INTEGER AS active_months, title_total::BIGINT AS total_checkouts,
       title_total / sum(factor) AS adjusted_demand
FROM fitted
WHERE iteration = 10
GROUP BY title, title_total
