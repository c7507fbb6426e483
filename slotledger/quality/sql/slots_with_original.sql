-- Each slot that could be a double submit, with the first-booked slot of its group.
-- uses: resolved_slots
SELECT
    *,
    first_value(appointment_id) OVER booking AS original_id,
    first_value(booked_at) OVER booking AS original_booked_at
FROM resolved_slots
WHERE patient_id IS NOT NULL AND scheduled_for IS NOT NULL
WINDOW booking AS (
    PARTITION BY patient_id, doctor_id, location, scheduled_for
    ORDER BY booked_at NULLS LAST, appointment_id
)
