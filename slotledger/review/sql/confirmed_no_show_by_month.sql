-- uses: resolved_slots, stg_doctors, fct_appointments_confirmed
SELECT
    appointment_month, location, specialty, appointment_type,
    count(*) AS total_appointments,
    count(*) FILTER (decided.is_intended_visit) AS intended_visits,
    count(*) FILTER (decided.final_status = 'attended') AS attended_count,
    count(*) FILTER (decided.is_true_no_show) AS true_no_show_count,
    count(*) FILTER (decided.final_status = 'rescheduled') AS rescheduled_count,
    count(*) FILTER (decided.final_status = 'cancelled_patient') AS cancelled_patient_count,
    count(*) FILTER (decided.final_status = 'cancelled_clinic') AS cancelled_clinic_count,
    count(*) FILTER (decided.final_status = 'flagged_dq') AS flagged_dq_count,
    (20000 * true_no_show_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
        AS true_no_show_rate_pct,
    (20000 * attended_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
        AS attended_rate_pct,
    (20000 * rescheduled_count + total_appointments) // (2 * total_appointments) / 100
        AS reschedule_rate_pct,
    (20000 * (cancelled_patient_count + cancelled_clinic_count) + total_appointments)
        // (2 * total_appointments) / 100 AS cancellation_rate_pct
FROM resolved_slots
JOIN fct_appointments_confirmed AS decided USING (appointment_id)
LEFT JOIN stg_doctors USING (doctor_id)
GROUP BY appointment_month, location, specialty, appointment_type
