-- uses: resolved_slots
WITH conflicts (appointment_id, conflict, location, earlier, later) AS (
    SELECT appointment_id, 'checkout_before_check_in', location, checkout_at, checked_in_at
    FROM resolved_slots WHERE checkout_at < checked_in_at
    UNION ALL
    SELECT appointment_id, 'booked_after_visit', location, scheduled_for, booked_at
    FROM resolved_slots WHERE scheduled_for < booked_at
    UNION ALL
    SELECT appointment_id, 'visit_before_registration', location, scheduled_for, registered_at
    FROM resolved_slots JOIN raw_patients USING (patient_id) WHERE scheduled_for < registered_at
    UNION ALL
    SELECT appointment_id, 'attended_without_check_in', location, NULL, NULL
    FROM resolved_slots WHERE final_status = 'attended' AND checked_in_at IS NULL
    UNION ALL
    SELECT appointment_id, 'no_show_with_check_in', location, NULL, NULL
    FROM resolved_slots WHERE final_status = 'no_show' AND checked_in_at IS NOT NULL
    UNION ALL
    SELECT appointment_id, 'checkout_without_check_in', location, NULL, NULL
    FROM resolved_slots WHERE checkout_at IS NOT NULL AND checked_in_at IS NULL
)
SELECT
    appointment_id, conflict, location,
    (epoch_us(later) - epoch_us(earlier)) // 1000000 AS gap_seconds
FROM conflicts
