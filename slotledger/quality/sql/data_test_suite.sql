-- uses: stg_patients, stg_doctors, fct_appointments, dim_patient_engagement
-- uses: dim_flagged_dq, reconciliation_bridge
WITH ids AS (
    SELECT 'stg_patients' AS model, patient_id AS id FROM stg_patients
    UNION ALL SELECT 'stg_doctors', doctor_id FROM stg_doctors
    UNION ALL SELECT 'fct_appointments', appointment_id FROM fct_appointments
    UNION ALL SELECT 'dim_patient_engagement', patient_id FROM dim_patient_engagement
    UNION ALL SELECT 'dim_flagged_dq', appointment_id FROM dim_flagged_dq
),
id_columns (model, column_name) AS (
    VALUES
        ('stg_patients', 'patient_id'),
        ('stg_doctors', 'doctor_id'),
        ('fct_appointments', 'appointment_id'),
        ('dim_patient_engagement', 'patient_id'),
        ('dim_flagged_dq', 'appointment_id')
),
repeated AS (SELECT model, id FROM ids GROUP BY ALL HAVING count(id) > 1),
tests (model, column_name, test, failures) AS (
    SELECT *, 'not_null', (SELECT count(*) FROM ids WHERE model = tested.model AND id IS NULL)
    FROM id_columns AS tested
    UNION ALL
    SELECT *, 'unique', (SELECT count(*) FROM repeated WHERE model = tested.model)
    FROM id_columns AS tested
    WHERE model <> 'dim_flagged_dq'
    UNION ALL
    SELECT 'fct_appointments', 'patient_id', 'not_null', count(*) - count(patient_id)
    FROM fct_appointments
    UNION ALL
    SELECT 'fct_appointments', 'patient_id', 'relationships', count(patient_id)
    FROM fct_appointments ANTI JOIN stg_patients USING (patient_id)
    UNION ALL
    SELECT 'fct_appointments', 'final_status', 'not_null', count(*) - count(final_status)
    FROM fct_appointments
    UNION ALL
    SELECT 'fct_appointments', 'final_status', 'accepted_values', count(*)
    FROM fct_appointments
    WHERE final_status NOT IN (
        'attended', 'no_show', 'rescheduled',
        'cancelled_patient', 'cancelled_clinic', 'cancelled_unknown', 'flagged_dq'
    )
    UNION ALL
    SELECT 'fct_appointments', '', 'origins_not_in_denominator', count(*) FILTER (is_intended_visit)
    FROM fct_appointments
    WHERE is_confirmed_reschedule_origin
    UNION ALL
    SELECT 'fct_appointments', '', 'true_no_show_has_no_link', count(rescheduled_to_id)
    FROM fct_appointments
    WHERE is_true_no_show
    UNION ALL
    SELECT
        'dim_flagged_dq', '', 'flagged_count_ties_out',
        abs(count(*) - (SELECT flagged_dq_count FROM reconciliation_bridge))
    FROM dim_flagged_dq
)
SELECT
    model, column_name, test,
    (SELECT count(*) FROM ids WHERE model = tests.model) AS rows_checked,
    failures,
    if(failures = 0, 'pass', 'error') AS status
FROM tests
