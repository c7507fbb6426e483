-- uses: resolved_slots, stg_patients
SELECT
    patient_id, home_location, insurance_plan, age_band, sex,
    count(*) AS total_appointments,
    count(*) FILTER (is_intended_visit) AS intended_visits,
    count(*) FILTER (final_status = 'attended') AS attended_count,
    count(*) FILTER (is_true_no_show) AS true_no_show_count,
    count(*) FILTER (final_status = 'rescheduled') AS rescheduled_count,
    count(*) FILTER (final_status = 'cancelled_patient') AS cancelled_patient_count,
    count(*) FILTER (final_status = 'cancelled_clinic') AS cancelled_clinic_count,
    count(*) FILTER (final_status = 'flagged_dq') AS flagged_dq_count,
    (20000 * true_no_show_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
        AS no_show_rate_pct,
    (20000 * attended_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
        AS attended_rate_pct,
    (20000 * rescheduled_count + total_appointments) // (2 * total_appointments) / 100
        AS reschedule_rate_pct,
    max(scheduled_for) AS last_appointment_date,
    min(scheduled_for) AS first_appointment_date,
    CASE
        WHEN true_no_show_count = 0 THEN 'no_history'
        WHEN 100 * true_no_show_count < 15 * intended_visits THEN 'low_risk'
        WHEN 100 * true_no_show_count < 30 * intended_visits THEN 'medium_risk'
        ELSE 'high_risk'
    END AS engagement_risk
FROM resolved_slots
LEFT JOIN stg_patients USING (patient_id)
GROUP BY patient_id, home_location, insurance_plan, age_band, sex
