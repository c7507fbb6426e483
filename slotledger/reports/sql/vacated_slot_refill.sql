-- uses: resolved_slots
SELECT
    clinic, vacated_by,
    count(*) AS vacated,
    count(*) FILTER (is_refilled) AS refilled,
    refilled / vacated AS refill_rate
FROM (
    SELECT
        clinic,
        CASE
            WHEN has_rescheduled_status OR has_rescheduled_to_link THEN 'moved'
            WHEN raw_status = 'cancelled' THEN 'cancelled'
            WHEN is_true_no_show THEN 'missed'
        END AS vacated_by,
        EXISTS (
            SELECT 1
            FROM resolved_slots
            WHERE final_status = 'attended'
                AND doctor_id = slot.doctor_id
                AND scheduled_for = slot.scheduled_for
                AND patient_id <> slot.patient_id
        ) AS is_refilled
    FROM resolved_slots AS slot
    WHERE doctor_id IS NOT NULL AND scheduled_for IS NOT NULL
)
WHERE vacated_by IS NOT NULL
GROUP BY clinic, vacated_by
