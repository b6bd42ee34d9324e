SELECT series_name, checkout_year, checkout_month, min(published_at) FILTER (so_far >= 20) AS reached_at,
       sum(n)::BIGINT AS total_checkouts
FROM (
    SELECT *, sum(n) OVER (PARTITION BY series_name, checkout_year, checkout_month ORDER BY published_at) AS so_far
    FROM feed_messages JOIN watched ON title = watched_title AND material_type IS NOT DISTINCT FROM watched_format
    WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12 AND n > 0
)
GROUP BY ALL
HAVING sum(n) >= 20
