-- uses: daily_run_status, fct_appointments, fct_appointments_confirmed, dim_flagged_dq
WITH fact AS (
    SELECT * EXCLUDE (status_before)
    FROM fct_appointments_confirmed
    JOIN (
        SELECT
            appointment_id, patient_id, appointment_month, location, specialty, appointment_type,
            total_billed
        FROM fct_appointments
    ) USING (appointment_id)
),
counts AS (
    SELECT
        CASE grouping(patient_id, location)
            WHEN 1 THEN 'dim_patient_engagement'
            WHEN 2 THEN 'fct_no_show_by_month'
            ELSE 'reconciliation_bridge'
        END AS table_name,
        patient_id, appointment_month, location, specialty, appointment_type,
        count(*) AS slots,
        count(*) FILTER (is_intended_visit) AS intended_visits,
        count(*) FILTER (final_status = 'attended') AS attended_count,
        count(*) FILTER (is_true_no_show) AS true_no_show_count,
        count(*) FILTER (final_status = 'no_show') AS keyed_no_shows,
        count(*) FILTER (final_status = 'rescheduled') AS rescheduled_count,
        count(*) FILTER (final_status = 'flagged_dq') AS flagged_dq_count,
        (20000 * true_no_show_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
            AS rate
    FROM fact
    GROUP BY GROUPING SETS (
        (patient_id), (appointment_month, location, specialty, appointment_type), ()
    )
),
marts AS (
    SELECT 'fct_appointments' AS table_name, * FROM fact
    UNION ALL BY NAME
    SELECT 'dim_flagged_dq' AS table_name, *
    FROM dim_flagged_dq
    SEMI JOIN (FROM fact WHERE final_status = 'flagged_dq') USING (appointment_id)
    UNION ALL BY NAME
    SELECT *, slots AS total_appointments, rate AS true_no_show_rate_pct
    FROM counts
    WHERE table_name = 'fct_no_show_by_month'
    UNION ALL BY NAME
    SELECT
        *,
        slots AS total_appointments,
        CASE
            WHEN true_no_show_count = 0 THEN 'no_history'
            WHEN 100 * true_no_show_count < 15 * intended_visits THEN 'low_risk'
            WHEN 100 * true_no_show_count < 30 * intended_visits THEN 'medium_risk'
            ELSE 'high_risk'
        END AS engagement_risk
    FROM counts
    WHERE table_name = 'dim_patient_engagement'
    UNION ALL BY NAME
    SELECT
        *,
        slots AS total_slots,
        rate AS true_no_show_rate_pct,
        (20000 * keyed_no_shows + slots) // nullif(2 * slots, 0) / 100 AS ops_dashboard_rate_pct,
        (20000 * (true_no_show_count + flagged_dq_count) + intended_visits + flagged_dq_count)
            // nullif(2 * (intended_visits + flagged_dq_count), 0) / 100 AS worst_case_rate_pct
    FROM counts
    WHERE table_name = 'reconciliation_bridge'
)
SELECT
    table_name, appointment_id, patient_id, appointment_month, location, specialty,
    appointment_type, final_status, is_true_no_show, is_intended_visit, total_billed, dq_reason,
    billing_hint, total_appointments, total_slots, intended_visits, attended_count,
    true_no_show_count, rescheduled_count, flagged_dq_count, true_no_show_rate_pct,
    ops_dashboard_rate_pct, worst_case_rate_pct, engagement_risk, confirmed_by, confirmed_at,
    run_status
FROM daily_run_status
LEFT JOIN (SELECT *, 'published' AS run_status FROM marts) USING (run_status)
