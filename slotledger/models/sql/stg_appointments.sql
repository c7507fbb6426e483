SELECT
    appointment_id, patient_id, doctor_id, location,
    lower(appointment_type) AS appointment_type,
    scheduled_for, booked_at, checked_in_at, checkout_at, cancel_reason,
    rescheduled_to_id, rescheduled_from_id,
    word AS raw_status,
    coalesce(
        CASE word
            WHEN 'attended' THEN 'attended'
            WHEN 'no_show' THEN 'no_show'
            WHEN 'missed' THEN 'no_show'
            WHEN 'no-show' THEN 'no_show'
            WHEN 'cancelled' THEN CASE
                WHEN reason IS NULL THEN 'cancelled_unknown'
                WHEN reason = 'patient_request' THEN 'cancelled_patient'
                WHEN reason IN ('clinic_cancelled', 'provider_unavailable', 'weather')
                    THEN 'cancelled_clinic'
            END
            WHEN 'rescheduled' THEN if(rescheduled_to_id IS NULL, NULL, 'rescheduled')
        END,
        'flagged_dq'
    ) AS canonical_status,
    word IS NOT DISTINCT FROM 'rescheduled' AS has_rescheduled_status,
    rescheduled_to_id IS NOT NULL AS has_rescheduled_to_link,
    rescheduled_from_id IS NOT NULL AS is_reschedule_target,
    has_rescheduled_status AND has_rescheduled_to_link AS is_confirmed_reschedule_origin
FROM (
    SELECT *, lower(trim(status, ' ')) AS word, lower(trim(cancel_reason, ' ')) AS reason
    FROM raw_appointments
)
