-- uses: resolved_slots, logical_visits
WITH visits AS (
    SELECT
        visit.*,
        first_slot.clinic IS DISTINCT FROM last_slot.clinic
            OR first_slot.appointment_month IS DISTINCT FROM last_slot.appointment_month AS has_left
    FROM logical_visits AS visit
    JOIN resolved_slots AS first_slot ON first_slot.appointment_id = original_appointment_id
    JOIN resolved_slots AS last_slot ON last_slot.appointment_id = visit.appointment_id
)
SELECT
    clinic, appointment_month,
    count(*) AS raw_slots,
    count(*) - count(ended.slots) AS superseded_slots,
    count(started.slots) AS visits_started,
    count(*) FILTER (started.has_left) AS moved_out,
    count(*) FILTER (ended.has_left) AS moved_in,
    count(ended.slots) AS visits_ended,
    count(*) FILTER (ended.final_status = 'attended') AS attended,
    count(*) FILTER (ended.is_true_no_show) AS true_no_shows,
    count(*) FILTER (ended.final_status = 'no_show' AND NOT ended.is_true_no_show)
        AS linked_no_shows,
    count(*) FILTER (ended.final_status LIKE 'cancelled%') AS cancelled,
    count(*) FILTER (ended.final_status = 'flagged_dq') AS flagged_dq,
    TRUE AS ties_out
FROM resolved_slots AS slot
LEFT JOIN visits AS started ON started.original_appointment_id = slot.appointment_id
LEFT JOIN visits AS ended ON ended.appointment_id = slot.appointment_id
GROUP BY clinic, appointment_month
