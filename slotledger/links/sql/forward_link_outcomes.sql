-- Walks backwards from the slots where walks can end; what is never reached leads into a loop.
-- uses: stg_appointments
WITH RECURSIVE walks (appointment_id, ending, last_appointment_id, hops, last_status) AS (
    SELECT
        appointment_id, if(has_rescheduled_to_link, 'dangling', 'reached'),
        appointment_id, 0::BIGINT, canonical_status
    FROM stg_appointments AS slot
    WHERE NOT EXISTS (SELECT 1 FROM raw_appointments WHERE appointment_id = slot.rescheduled_to_id)
    UNION ALL
    SELECT slot.appointment_id, ending, last_appointment_id, hops + 1, last_status
    FROM walks
    JOIN raw_appointments AS slot ON slot.rescheduled_to_id = walks.appointment_id
)
SELECT
    appointment_id, raw_status, ifnull(ending, 'loop') AS ending,
    last_appointment_id, hops, last_status
FROM stg_appointments
LEFT JOIN walks USING (appointment_id)
WHERE has_rescheduled_to_link
