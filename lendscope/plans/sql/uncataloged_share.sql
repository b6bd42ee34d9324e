SELECT part AS uncataloged_checkouts, whole AS total_checkouts,
       sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) / 100 AS share_pct
FROM (
    SELECT coalesce(sum(n) FILTER (title = '<Unknown Title>' OR starts_with(title, 'Uncataloged')), 0)::BIGINT AS part,
           sum(n)::BIGINT AS whole
    FROM counted
)
