WITH keyed (table_name, column_name, key_value, whole_row) AS (
    SELECT 'raw_patients', 'patient_id', patient_id, to_json(p) FROM raw_patients AS p
    UNION ALL
    SELECT 'raw_doctors', 'doctor_id', doctor_id, to_json(d) FROM raw_doctors AS d
    UNION ALL
    SELECT
        'raw_appointments',
        unnest(['appointment_id', 'rescheduled_to_id', 'rescheduled_from_id']),
        unnest([appointment_id, rescheduled_to_id, rescheduled_from_id]),
        to_json(a)
    FROM raw_appointments AS a
    UNION ALL
    SELECT 'raw_billing', 'billing_id', billing_id, to_json(b) FROM raw_billing AS b
    UNION ALL
    SELECT 'review_decisions', 'appointment_id', appointment_id, to_json(r)
    FROM review_decisions AS r
)
SELECT
    table_name, column_name, key_value,
    count(*) AS occurrences,
    count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING count(key_value) > 1
