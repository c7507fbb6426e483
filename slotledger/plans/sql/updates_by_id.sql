-- The distinct updates with update_id standing in as the slot's id, so that they can be staged.
SELECT DISTINCT * REPLACE (update_id AS appointment_id), appointment_id AS slot_id
FROM appointment_updates
