-- uses: resolved_slots
SELECT
    ['clinic_month', 'clinic', 'month', 'total'][grouping(clinic, appointment_month) + 1] AS level,
    clinic, appointment_month,
    count(*) AS slots,
    count(*) FILTER (is_intended_visit) AS intended_visits,
    count(*) FILTER (is_true_no_show) AS misses,
    count(*) FILTER (final_status = 'no_show') AS keyed_no_shows,
    count(rescheduled_to_id) FILTER (final_status = 'no_show') AS misflagged_reschedules,
    count(cancel_reason) FILTER (final_status = 'no_show') AS misflagged_cancels,
    keyed_no_shows / nullif(slots, 0) AS ops_rate,
    misses / nullif(intended_visits, 0) AS true_rate
FROM resolved_slots
GROUP BY CUBE (clinic, appointment_month)
