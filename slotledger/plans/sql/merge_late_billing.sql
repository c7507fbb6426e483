-- uses: stg_billing
WITH lines AS (
    SELECT
        *,
        (posted_at >= TIMESTAMP '2024-12-01') IS TRUE AS is_late,
        ifnull(list_position(['office_visit', 'no_show_fee', 'late_cancel_fee'], line_type), 4)
            AS strength,
        ['likely_attended', 'likely_no_show', 'likely_late_cancel', 'no_billing_signal'][strength]
            AS hint
    FROM stg_billing
    WHERE appointment_id IS NOT NULL
)
SELECT
    appointment_id,
    count(*) FILTER (NOT is_late) AS old_line_count,
    count(*) AS new_line_count,
    ifnull(sum(billed_amount) FILTER (NOT is_late), 0)::DECIMAL(22, 2) AS old_total_billed,
    ifnull(sum(billed_amount), 0)::DECIMAL(22, 2) AS new_total_billed,
    ifnull(arg_min(hint, strength) FILTER (NOT is_late), 'no_billing_signal') AS old_billing_hint,
    arg_min(hint, strength) AS new_billing_hint
FROM lines
GROUP BY appointment_id
HAVING bool_or(is_late)
