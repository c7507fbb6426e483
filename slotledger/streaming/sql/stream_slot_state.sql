-- uses: staged_updates
SELECT DISTINCT ON (appointment_id)
    appointment_id, update_id AS last_update_id, changed_at, patient_id, scheduled_for, is_deleted,
    canonical_status,
    count(*) OVER (PARTITION BY appointment_id) AS updates
FROM staged_updates
ORDER BY appointment_id, changed_at DESC, update_id DESC
