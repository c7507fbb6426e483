-- uses: flagged_slots, trail_deliveries
SELECT
    appointment_id, patient_id, doctor_id, location, appointment_type, scheduled_for, raw_status,
    dq_reason, billing_hint, confirmed_status, confirmed_by, confirmed_at,
    confirmed_status IS NOT NULL AND billing_hint LIKE 'likely%' AS billing_signal_used,
    TIMESTAMP '2025-01-01 06:00:00' AS queue_generated_at
FROM trail_deliveries
JOIN flagged_slots USING (appointment_id)
