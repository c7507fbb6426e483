-- Each distinct update with the staged columns of the slot that it carries.
-- uses: updates_by_id, stg_appointments over updates_by_id as staged
SELECT
    update_id, changed_at, received_at, is_deleted IS TRUE AS is_deleted, slot_id AS appointment_id,
    staged.* EXCLUDE (appointment_id)
FROM staged
JOIN updates_by_id USING (appointment_id)
