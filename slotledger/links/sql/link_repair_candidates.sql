-- uses: stg_appointments
WITH lost AS (
    SELECT *
    FROM stg_appointments AS slot
    WHERE has_rescheduled_status
        AND NOT EXISTS (SELECT 1 FROM raw_appointments WHERE appointment_id = slot.rescheduled_to_id)
),
best AS (
    SELECT DISTINCT ON (lost.appointment_id)
        lost.appointment_id,
        if(other.rescheduled_from_id IS NULL, 'next_booking', 'back_link') AS evidence,
        other.appointment_id AS candidate_id,
        other.scheduled_for AS candidate_scheduled_for
    FROM lost
    JOIN raw_appointments AS other USING (patient_id)
    WHERE other.appointment_id <> lost.appointment_id
        AND (
            other.rescheduled_from_id = lost.appointment_id
            OR other.rescheduled_from_id IS NULL
                AND other.doctor_id = lost.doctor_id
                AND other.scheduled_for > lost.scheduled_for
                AND other.scheduled_for <= lost.scheduled_for + INTERVAL 60 DAY
        )
    ORDER BY
        lost.appointment_id, evidence,
        if(evidence = 'next_booking', candidate_scheduled_for, NULL), candidate_id
)
SELECT appointment_id, ifnull(evidence, 'none') AS evidence, candidate_id, candidate_scheduled_for
FROM lost
LEFT JOIN best USING (appointment_id)
