SELECT DISTINCT ON (appointment_id) *
FROM appointment_updates
ORDER BY appointment_id, changed_at DESC, update_id DESC
