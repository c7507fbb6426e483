-- Walks from every slot, one validated move at a time, until it ends or comes back to its start.
-- uses: resolved_slots
WITH RECURSIVE steps AS (
    SELECT appointment_id AS here, rescheduled_to_id AS there
    FROM resolved_slots
    WHERE final_status = 'rescheduled'
),
walks (first_id, here, slots) AS (
    SELECT appointment_id, appointment_id, 1::BIGINT FROM resolved_slots
    UNION ALL
    SELECT first_id, there, slots + 1 FROM walks JOIN steps USING (here) WHERE there <> first_id
),
visits AS (
    SELECT
        first_id,
        max(slots) AS slots,
        count(there) = count(*) AS is_loop,
        if(is_loop, first_id, arg_max(here, slots)) AS last_id
    FROM walks
    LEFT JOIN steps USING (here)
    GROUP BY first_id
    HAVING if(is_loop, first_id = min(here), first_id NOT IN (SELECT there FROM steps))
)
SELECT
    last_id AS appointment_id,
    first_id AS original_appointment_id,
    last_slot.patient_id,
    if(is_loop, 'flagged_dq', last_slot.final_status) AS final_status,
    last_slot.scheduled_for,
    first_slot.scheduled_for AS original_scheduled_for,
    slots,
    is_loop,
    last_slot.is_true_no_show
FROM visits
JOIN resolved_slots AS first_slot ON first_slot.appointment_id = first_id
JOIN resolved_slots AS last_slot ON last_slot.appointment_id = last_id
