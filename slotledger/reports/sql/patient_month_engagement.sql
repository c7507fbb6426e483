-- uses: resolved_slots
SELECT
    *,
    misses / nullif(intended_visits, 0) AS no_show_rate,
    attended / nullif(intended_visits, 0) AS attended_rate,
    rescheduled / slots AS reschedule_rate,
    cancelled / slots AS cancellation_rate,
    CASE
        WHEN sum(misses) OVER so_far = 0 THEN 'no_history'
        WHEN sum(100 * misses - 15 * intended_visits) OVER so_far < 0 THEN 'low_risk'
        WHEN sum(100 * misses - 30 * intended_visits) OVER so_far < 0 THEN 'medium_risk'
        ELSE 'high_risk'
    END AS risk_to_date
FROM (
    SELECT
        patient_id, appointment_month,
        count(*) AS slots,
        count(*) FILTER (is_intended_visit) AS intended_visits,
        count(*) FILTER (is_true_no_show) AS misses,
        count(*) FILTER (final_status = 'attended') AS attended,
        count(*) FILTER (final_status = 'rescheduled') AS rescheduled,
        count(*) FILTER (final_status IN ('cancelled_patient', 'cancelled_clinic')) AS cancelled
    FROM resolved_slots
    WHERE patient_id IS NOT NULL AND appointment_month IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY patient_id ORDER BY appointment_month)
