WITH RECURSIVE totals AS (
    SELECT [checkout_type] AS system, month_start, sum(n)::BIGINT AS total FROM dated_loans GROUP BY ALL
), months (system, month_start, total, sound_months) AS (
    SELECT system, min(month_start), arg_min(total, month_start), []::BIGINT[] FROM totals GROUP BY system
    UNION ALL
    SELECT m.system, (m.month_start + INTERVAL 1 MONTH)::DATE, coalesce(t.total, 0),
           if(len(sound_months) = 12 AND 4 * m.total < list_median(sound_months),
              sound_months, list_append(sound_months, m.total)[-12:])
    FROM months m LEFT JOIN totals t ON t.system = m.system AND t.month_start = m.month_start + INTERVAL 1 MONTH
    WHERE m.month_start < (SELECT max(month_start) FROM totals)
)
SELECT system[1] AS checkout_type, month_start, total AS total_checkouts,
       list_median(sound_months) AS usual_checkouts, usual_checkouts - total AS shortfall
FROM months
WHERE len(sound_months) = 12 AND 4 * total < usual_checkouts
