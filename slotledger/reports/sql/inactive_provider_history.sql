-- uses: stg_appointments, stg_doctors
SELECT
    doctor_id, provider_name, specialty,
    count(appointment_id) AS slots,
    count(*) FILTER (raw_status = 'attended') AS attended_slots,
    count(DISTINCT patient_id) FILTER (raw_status = 'attended') AS patients,
    count(*) FILTER (raw_status = 'scheduled' AND year(scheduled_for) >= 2025) AS open_slots,
    max(scheduled_for) FILTER (raw_status = 'attended') AS last_attended_at,
    slots > 0 AS has_history
FROM stg_doctors
LEFT JOIN stg_appointments USING (doctor_id)
WHERE NOT is_active
GROUP BY doctor_id, provider_name, specialty
