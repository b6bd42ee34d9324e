WITH trends AS (
    SELECT a.material_group, a.month_start, a.total_checkouts,
           sum(b.total_checkouts * if(abs(date_diff('month', a.month_start, b.month_start)) = 6, 1, 2)) / 24 AS trend
    FROM monthly_series a
    JOIN monthly_series b
      ON a.material_group = b.material_group AND abs(date_diff('month', a.month_start, b.month_start)) <= 6
    GROUP BY ALL
    HAVING count(*) = 13
)
SELECT material_group, month(month_start)::INTEGER AS checkout_month,
       avg(total_checkouts / trend) AS seasonal_index, count(*)::INTEGER AS years_used
FROM trends
WHERE trend > 0
GROUP BY ALL
