-- uses: resolved_slots
SELECT
    miss.appointment_id,
    miss.patient_id,
    miss.scheduled_for AS missed_at,
    visit.appointment_id AS return_appointment_id,
    visit.scheduled_for AS returned_at,
    (visit.visit_date - miss.visit_date)::INTEGER AS days_to_return,
    if(returned_at IS NULL, NULL, (visit.doctor_id = miss.doctor_id) IS TRUE) AS same_provider
FROM (
    SELECT *
    FROM resolved_slots
    WHERE is_true_no_show AND patient_id IS NOT NULL AND scheduled_for IS NOT NULL
) AS miss
ASOF LEFT JOIN (
    SELECT DISTINCT ON (patient_id, scheduled_for) *
    FROM resolved_slots
    WHERE final_status = 'attended' AND scheduled_for IS NOT NULL
    ORDER BY patient_id, scheduled_for, appointment_id
) AS visit ON visit.patient_id = miss.patient_id AND visit.scheduled_for > miss.scheduled_for
