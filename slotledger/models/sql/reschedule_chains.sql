-- uses: stg_appointments
SELECT
    origin.appointment_id,
    origin.rescheduled_to_id AS target_appointment_id,
    origin.patient_id,
    origin.scheduled_for AS original_scheduled_for,
    target.scheduled_for AS target_scheduled_for,
    target.canonical_status AS target_status,
    (target.rescheduled_from_id = origin.appointment_id) IS TRUE AS is_chain_validated,
    target.appointment_id IS NULL AS is_broken_chain,
    if(origin.has_rescheduled_to_link, 'reschedule_origin', 'status_only_mismatch') AS chain_role
FROM stg_appointments AS origin
LEFT JOIN stg_appointments AS target
    ON target.appointment_id = origin.rescheduled_to_id
    AND target.patient_id = origin.patient_id
    AND target.is_reschedule_target
WHERE origin.has_rescheduled_status
