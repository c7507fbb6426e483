-- uses: billed_slots
SELECT
    final_status, billing_hint,
    count(*) AS slots,
    count(*) / sum(count(*)) OVER (PARTITION BY final_status) AS share,
    sum(total_billed)::DECIMAL(22, 2) AS total_billed,
    count(*) FILTER (has_cross_month_posting) AS cross_month_slots
FROM billed_slots
GROUP BY final_status, billing_hint
