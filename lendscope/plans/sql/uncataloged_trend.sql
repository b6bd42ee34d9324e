SELECT *, (unknown_checkouts + uncataloged_checkouts) / total_checkouts AS placeholder_share
FROM (
    SELECT checkout_year, material_group, sum(n)::BIGINT AS total_checkouts,
           sum(if(title = '<Unknown Title>', n, 0))::BIGINT AS unknown_checkouts,
           sum(if(starts_with(title, 'Uncataloged'), n, 0))::BIGINT AS uncataloged_checkouts,
           sum(if(coalesce(title, '') = '', n, 0))::BIGINT AS untitled_checkouts
    FROM dated_loans
    GROUP BY ALL
)
