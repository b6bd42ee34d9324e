WITH months AS (
    SELECT title, month_start, sum(n) AS total,
           date_diff('month', lag(month_start) OVER in_time, month_start) - 1 AS gap,
           date_diff('month', DATE '2000-01-01', month_start) - row_number() OVER in_time AS streak
    FROM titled_loans
    GROUP BY title, month_start
    WINDOW in_time AS (PARTITION BY title ORDER BY month_start)
)
SELECT title, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INTEGER AS active_months,
       max(streak_length)::INTEGER AS longest_streak, coalesce(max(gap), 0)::INTEGER AS longest_gap,
       date_diff('month', max(month_start), (SELECT max(month_start) FROM months))::INTEGER AS idle_months,
       sum(total)::BIGINT AS total_checkouts
FROM (SELECT *, count(*) OVER (PARTITION BY title, streak) AS streak_length FROM months)
GROUP BY title
