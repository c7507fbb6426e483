-- Every link in either direction, with how the slot that it names answers.
-- uses: resolved_slots
WITH links AS (
    SELECT *, 'forward' AS direction, rescheduled_to_id AS named_id FROM resolved_slots
    UNION ALL
    SELECT *, 'backward', rescheduled_from_id FROM resolved_slots
)
SELECT
    clinic, appointment_month, direction,
    if(direction = 'forward', named.rescheduled_from_id, named.rescheduled_to_id) AS answer,
    CASE
        WHEN named_id = links.appointment_id THEN 'self_link'
        WHEN named.appointment_id IS NULL THEN 'dangling'
        WHEN (named.patient_id = links.patient_id) IS NOT TRUE THEN 'other_patient'
        WHEN answer IS NULL THEN 'no_return_link'
        WHEN answer = links.appointment_id THEN 'sound'
        ELSE 'returns_elsewhere'
    END AS link_state
FROM links
LEFT JOIN raw_appointments AS named ON named.appointment_id = named_id
WHERE named_id IS NOT NULL
