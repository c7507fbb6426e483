-- uses: slots_with_original
SELECT
    patient_id, doctor_id, location, scheduled_for,
    count(*) AS slots,
    list(appointment_id ORDER BY appointment_id) AS appointment_ids,
    original_id AS kept_appointment_id,
    count(DISTINCT [raw_status]) > 1 AS statuses_differ
FROM slots_with_original
GROUP BY ALL
HAVING slots > 1
