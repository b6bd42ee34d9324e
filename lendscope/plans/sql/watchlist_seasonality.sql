WITH matches AS (
    SELECT * FROM counted JOIN watched ON title = watched_title AND material_type IS NOT DISTINCT FROM watched_format
)
SELECT series_name, checkout_month, count(title) AS num_rows, count(DISTINCT title) AS distinct_titles,
       coalesce(sum(n), 0)::BIGINT AS total_checkouts
FROM (SELECT DISTINCT series_name, unnest(range(1, 13))::INTEGER AS checkout_month FROM title_watchlist)
LEFT JOIN matches USING (series_name, checkout_month)
GROUP BY ALL
