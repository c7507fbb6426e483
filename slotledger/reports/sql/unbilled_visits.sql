-- uses: resolved_slots
SELECT
    min(slot.appointment_id) FILTER (raw_status = 'attended') AS appointment_id,
    slot.patient_id, doctor_id, clinic, scheduled_for,
    (DATE '2025-01-01' - visit_date)::INTEGER AS age_days,
    if(count(billing_id) = 0, 'never_billed', 'nothing_standing') AS finding
FROM resolved_slots AS slot
LEFT JOIN (SELECT DISTINCT * FROM raw_billing) AS line
    ON line.appointment_id = slot.appointment_id AND lower(trim(line_type, ' ')) = 'office_visit'
WHERE age_days > 60
GROUP BY
    slot.patient_id, doctor_id, location, clinic, scheduled_for, visit_date,
    if(slot.patient_id IS NULL, slot.appointment_id, NULL)
HAVING bool_or(raw_status = 'attended') AND coalesce(sum(billed_amount), 0) <= 0
