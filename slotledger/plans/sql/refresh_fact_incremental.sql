-- uses: merge_slot_updates, resolved_slots, resolved_slots over merge_slot_updates as rebuilt
SELECT
    appointment_id,
    CASE
        WHEN was.final_status IS NULL THEN 'added'
        WHEN rebuilt.final_status IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    appointment_id IN (SELECT appointment_id FROM appointment_updates) AS has_own_update,
    was.final_status AS old_final_status,
    rebuilt.final_status AS new_final_status,
    was.is_true_no_show AS old_is_true_no_show,
    rebuilt.is_true_no_show AS new_is_true_no_show,
    was.is_intended_visit AS old_is_intended_visit,
    rebuilt.is_intended_visit AS new_is_intended_visit,
    was.appointment_month AS old_appointment_month,
    rebuilt.appointment_month AS new_appointment_month
FROM resolved_slots AS was
FULL JOIN rebuilt USING (appointment_id)
WHERE old_final_status IS DISTINCT FROM new_final_status
    OR old_is_true_no_show <> new_is_true_no_show
    OR old_is_intended_visit <> new_is_intended_visit
    OR old_appointment_month IS DISTINCT FROM new_appointment_month
