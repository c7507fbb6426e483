-- uses: stg_appointments
SELECT
    appointment_id, slot.patient_id, location,
    CASE
        WHEN raw_status = 'attended' THEN 'attended'
        WHEN raw_status = 'rescheduled' OR rescheduled_to_id IS NOT NULL THEN 'moved'
        WHEN raw_status = 'cancelled' OR cancel_reason IS NOT NULL THEN 'cancelled'
        WHEN canonical_status <> 'no_show' THEN 'unclear'
    END AS finding,
    count(*) AS fee_lines,
    sum(billed_amount)::DECIMAL(22, 2) AS net_fee
FROM stg_appointments AS slot
JOIN (SELECT DISTINCT * FROM raw_billing) USING (appointment_id)
WHERE lower(line_type) = 'no_show_fee' AND finding IS NOT NULL
GROUP BY ALL
HAVING net_fee > 0
