-- uses: billed_slots, merge_late_billing
WITH refreshes AS (
    SELECT appointment_id, if(max(posted_at) < TIMESTAMP '2024-12-16', 1, 2) AS last_refresh
    FROM raw_billing
    WHERE posted_at >= TIMESTAMP '2024-12-01'
    GROUP BY appointment_id
)
SELECT
    appointment_id, final_status, has_office_visit_charge, has_no_show_fee, has_late_cancel_fee,
    total_billed, billing_line_count,
    if(final_status = 'flagged_dq', billing_hint, NULL) AS billing_hint,
    coalesce(old_total_billed, total_billed) AS old_total_billed,
    coalesce(old_line_count, billing_line_count) AS old_billing_line_count,
    if(final_status = 'flagged_dq', coalesce(old_billing_hint, billing_hint), NULL)
        AS old_billing_hint,
    coalesce(last_refresh, 0) AS last_refresh
FROM billed_slots
LEFT JOIN merge_late_billing USING (appointment_id)
LEFT JOIN refreshes USING (appointment_id)
