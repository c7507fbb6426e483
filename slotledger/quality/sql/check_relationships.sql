WITH declared (child_table, child_column, parent_table) AS (
    VALUES
        ('raw_appointments', 'patient_id', 'raw_patients'),
        ('raw_appointments', 'doctor_id', 'raw_doctors'),
        ('raw_appointments', 'rescheduled_to_id', 'raw_appointments'),
        ('raw_appointments', 'rescheduled_from_id', 'raw_appointments'),
        ('raw_billing', 'appointment_id', 'raw_appointments'),
        ('raw_billing', 'patient_id', 'raw_patients'),
        ('review_decisions', 'appointment_id', 'raw_appointments')
),
children (child_table, child_column, id) AS (
    SELECT
        'raw_appointments',
        unnest(['patient_id', 'doctor_id', 'rescheduled_to_id', 'rescheduled_from_id']),
        unnest([patient_id, doctor_id, rescheduled_to_id, rescheduled_from_id])
    FROM raw_appointments
    UNION ALL SELECT 'raw_billing', 'appointment_id', appointment_id FROM raw_billing
    UNION ALL SELECT 'raw_billing', 'patient_id', patient_id FROM raw_billing
    UNION ALL SELECT 'review_decisions', 'appointment_id', appointment_id FROM review_decisions
),
parents (parent_table, id) AS (
    SELECT 'raw_patients', patient_id FROM raw_patients
    UNION ALL SELECT 'raw_doctors', doctor_id FROM raw_doctors
    UNION ALL SELECT 'raw_appointments', appointment_id FROM raw_appointments
)
SELECT
    child_table, child_column, parent_table,
    count(children.child_table) AS child_rows,
    child_rows - count(children.id) AS null_rows,
    count(children.id) FILTER (parents.id IS NULL) AS orphan_rows,
    count(DISTINCT children.id) FILTER (parents.id IS NULL) AS orphan_values,
    if(orphan_rows = 0, 'pass', 'error') AS status
FROM declared
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (parent_table, id)
GROUP BY child_table, child_column, parent_table
