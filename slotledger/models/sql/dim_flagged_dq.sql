-- uses: flagged_slots, stg_patients, stg_doctors
SELECT
    appointment_id, patient_id, doctor_id, location, appointment_type, scheduled_for, booked_at,
    raw_status, canonical_status, cancel_reason, rescheduled_to_id, rescheduled_from_id,
    has_rescheduled_status, has_rescheduled_to_link, is_chain_validated, is_broken_chain,
    target_appointment_id, has_office_visit_charge, has_no_show_fee, has_late_cancel_fee,
    total_billed, age_band, insurance_plan, home_location, provider_name, specialty,
    dq_reason, billing_hint,
    FALSE AS is_reviewed,
    CAST(NULL AS VARCHAR) AS confirmed_status,
    CAST(NULL AS VARCHAR) AS confirmed_by,
    CAST(NULL AS TIMESTAMP) AS confirmed_at,
    TIMESTAMP '2025-01-01 06:00:00' AS queue_generated_at
FROM flagged_slots
LEFT JOIN stg_patients USING (patient_id)
LEFT JOIN stg_doctors USING (doctor_id)
