SELECT *,
       rolling_checkouts / nullif(sum(rolling_checkouts) OVER (PARTITION BY month_start), 0) AS rolling_share,
       rank() OVER (PARTITION BY month_start ORDER BY rolling_checkouts DESC)::INTEGER AS rolling_rank
FROM (
    SELECT a.month_start, a.material_group, a.total_checkouts, sum(b.total_checkouts)::BIGINT AS rolling_checkouts
    FROM monthly_series a
    JOIN monthly_series b
      ON a.material_group = b.material_group AND date_diff('month', b.month_start, a.month_start) BETWEEN 0 AND 11
    GROUP BY ALL
)
