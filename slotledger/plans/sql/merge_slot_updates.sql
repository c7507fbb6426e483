-- uses: latest_updates
SELECT *, CAST(NULL AS BIGINT) AS last_update_id
FROM raw_appointments
ANTI JOIN appointment_updates USING (appointment_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted), update_id
FROM latest_updates
WHERE is_deleted IS NOT TRUE
