-- The slots after those updates that delete a slot or name a known patient.
WITH sound AS (
    SELECT DISTINCT ON (appointment_id) *
    FROM appointment_updates
    WHERE is_deleted OR patient_id IN (SELECT patient_id FROM raw_patients)
    ORDER BY appointment_id, changed_at DESC, update_id DESC
)
SELECT * FROM raw_appointments ANTI JOIN sound USING (appointment_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted)
FROM sound
WHERE is_deleted IS NOT TRUE
